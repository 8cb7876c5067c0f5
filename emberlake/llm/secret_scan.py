"""Credentials in text, also inside nested encodings."""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from emberlake.llm.hashing import text_chunks

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

# URL, JSON and HTML escapes, and line ends inside wrapped base64, which stand for nothing.
_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\x[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\[\"\\/]|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};"
                     r"|&(?:quot|apos|amp|lt|gt|equals|colon|num);|(?<=[A-Za-z0-9+/]{60})\r?\n(?=[A-Za-z0-9+/]+={0,2}(?:\s|$))")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# A packed blob is unfolded in pieces of so many bytes, each with the end of the one before it.
PIECE = 1 << 24
OVERLAP = 1 << 12

Place = Callable[[int, int], tuple[int, int]]


def direct_secrets(text: str) -> Iterator[tuple[int, int, int]]:
    """``start, kind, end`` of secrets that stand in the text as it is; kinds by number."""
    raw = text.encode("utf-8", "replace").lower()
    if any(w in raw for w in _WORDS):
        yield from ((m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6)
    if b"akia" in raw:
        yield from ((m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20)
    yield from ((m.start(), 2, m.end()) for m in _HEX.finditer(text))


def _unescaped(text: str) -> tuple[str, Place]:
    """The text with its escapes resolved, and the way back from its spans."""
    parts, size, end = [], 0, 0
    # Where each stretch begins, in the new text and in the old one.
    new, old = [], []

    def add(part: str, start: int) -> None:
        nonlocal size
        new.append(size)
        old.append(start)
        parts.append(part)
        size += len(part)

    for m in _ESCAPE.finditer(text):
        add(text[end:m.start()], end)
        code, end = m[0], m.end()
        if code[0] == "&":
            add(unescape(code), m.start())
        elif code[0] == "%" or code[:2] == "\\x":
            width, at = (3 if code[0] == "%" else 4), m.start()
            for c in bytes.fromhex(code.replace("%", "").replace("\\x", "")).decode("utf-8", "replace"):
                add(c, min(at, end - width))
                at += width * (1 if c == "\ufffd" else len(c.encode()))
        elif code[:2] == "\\u":
            add(chr(int(code[2:], 16)).encode("utf-8", "replace").decode(), m.start())
        elif code[0] == "\\":
            add(code[1], m.start())
    add(text[end:], end)

    def back(place: int) -> int:
        i = bisect_right(new, place) - 1
        return old[i] + place - new[i]

    return "".join(parts), lambda a, b: (back(a), back(b))


def _unpacked(blob: bytes) -> Iterator[bytes]:
    """The content of a gzip or zlib blob and of those that follow it, in overlapping pieces."""
    tail = b""
    while blob:
        unpacker = zlib.decompressobj(47)
        while not unpacker.eof and blob:
            try:
                piece = unpacker.decompress(blob, PIECE)
            except zlib.error:
                return
            blob = unpacker.unconsumed_tail
            if piece:
                yield tail + piece
                tail = (tail + piece)[-OVERLAP:]
        blob = unpacker.unused_data


def _layers(text: str) -> Iterator[tuple[str, Place]]:
    """Texts encoded inside ``text``, each with the way from its spans to those of ``text``."""
    if _ESCAPE.search(text):
        yield _unescaped(text)
    for m in _BASE64.finditer(text):
        code = m[0].rstrip("=").replace("-", "+").replace("_", "/")
        if len(code) % 4 == 1 or code.isalpha() and (code.islower() or code[1:].islower()):
            continue
        try:
            blob = base64.b64decode(code + "=" * (-len(code) % 4), validate=True)
        except binascii.Error:
            continue
        if blob[:2] == b"\x1f\x8b" or (blob[:1] == b"\x78" and len(blob) > 2 and (blob[0] * 256 + blob[1]) % 31 == 0):
            for piece in _unpacked(blob):
                yield piece.decode("utf-8", "replace"), lambda a, b, o=m.start(), e=m.end(): (o, e)
        try:
            inner = blob.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if len(inner) == len(blob):
            yield inner, lambda a, b, o=m.start(), e=m.end(): (o + a * 4 // 3, min(e, o + -(-b * 4 // 3)))
        else:
            yield inner, lambda a, b, o=m.start(), e=m.end(): (o, e)


def all_secrets(text: str) -> set[tuple[int, int, int]]:
    """Direct secrets, and those in URL, Unicode, base64 and packed layers at any depth.

    A worklist holds texts still to unwrap. Each is unwrapped once, so encodings that lead
    back to an earlier text end. Secrets inside layers have the span of the text's characters
    that encode them.
    """
    found = set(direct_secrets(text))
    work: list[tuple[str, Place]] = [(text, lambda a, b: (a, b))]
    seen = {(text, 0)}
    while work:
        outer, place = work.pop()
        for inner, within in _layers(outer):
            where = place(*within(0, len(inner)))
            if inner == outer or (inner, where[0]) in seen:
                continue
            seen.add((inner, where[0]))
            to = lambda a, b, place=place, within=within: place(*within(a, b))
            for start, kind, end in direct_secrets(inner):
                a, b = to(start, end)
                found.add((a, kind, b))
            work.append((inner, to))
    return found


def scan_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, ``direct`` and ``secrets``.

    Both are arrays of ``start, kind, end`` in order, in characters with the end exclusive;
    kinds are numbers into KINDS. ``direct`` has the secrets that stand in the text as they
    are, ``secrets`` also those inside encodings. Null and empty texts have none; very long ones
    are scanned whole, and repeated rows get equal results.
    """
    data = docs.select(F.col("text").cast("string").alias("_text"), *keep)
    spans = ArrayType(StructType([StructField("start", LongType()), StructField("kind", IntegerType()), StructField("end", LongType())]))
    schema = StructType([*data.schema.fields[1:], StructField("direct", spans), StructField("secrets", spans)])
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def run(batches):
        rows = lambda spans: [dict(zip(("start", "kind", "end"), s)) for s in sorted(spans)]
        for batch in batches:
            direct, every = [], []
            for chunk in text_chunks(batch.column(0)):
                for i in range(len(chunk)):
                    text = chunk.text(i)
                    direct.append(rows(direct_secrets(text)))
                    every.append(rows(all_secrets(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(direct, span), pa.array(every, span)],
                                             [*batch.schema.names[1:], "direct", "secrets"])

    return data.mapInArrow(run, schema)

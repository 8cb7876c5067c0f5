"""Fingerprints that stay alike when part of a text changes.

A text is cut where a rolling hash of the last seven bytes ends in enough zero bits, so an
edit moves only the cuts around it. Each piece gives two characters of the fingerprint. Texts
are compared by the edit distance of their pieces, where they are cut equally fine.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from emberlake.llm.hashing import U64, RollingHash, text_chunks
from emberlake.llm.tables import stored

WINDOW = 7
# A text is cut so finely that it has half as many pieces to this many, but after one byte in 2**FINEST at most.
PIECES = 96
FINEST = 2

_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def fingerprints(texts: pa.Array) -> list[str]:
    """``level:pieces:pieces`` per text; the second list is of the text cut half as often.

    At level n, a cut falls behind one byte in 2**n. A piece equal to one of the three before it
    is left out, so a passage repeated over and over doesn't fill the fingerprint.
    """
    out = []
    for chunk in text_chunks(texts):
        rolling = RollingHash(chunk.data)
        windows = rolling.windows(WINDOW)
        at = np.flatnonzero(windows & U64((1 << FINEST) - 1) == 0)
        cuts, windows = at + WINDOW, windows[at]
        lows, highs = np.searchsorted(at, chunk.bounds[:-1]), np.searchsorted(cuts, chunk.bounds[1:], side="right")
        levels, borders, sizes = [], [], []
        for low, high, first, last in zip(lows.tolist(), highs.tolist(), chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist()):
            level = max(FINEST, ((last - first) // PIECES).bit_length())
            levels.append(level)
            for coarser in (level, level + 1):
                inner = cuts[low:high][windows[low:high] & U64((1 << coarser) - 1) == 0] if high > low else cuts[:0]
                ends = inner if len(inner) and inner[-1] == last or first == last else np.append(inner, last)
                borders.append(ends)
                sizes.append(len(ends))
        ends, part = np.concatenate(borders), np.repeat(np.arange(len(sizes)), sizes)
        starts = np.append(0, ends[:-1])
        new = np.append(True, part[1:] != part[:-1])[:len(part)]
        starts[:len(part)][new] = chunk.bounds[part[new] // 2]
        pieces = rolling.slices(starts[:len(part)], ends) >> U64(52)
        kept = np.ones(len(pieces), dtype=bool)
        for back in (1, 2, 3):
            kept[back:] &= (pieces[back:] != pieces[:-back]) | (part[back:] != part[:-back])
        pieces, part = pieces[kept], part[kept]
        letters = _ALPHABET[np.stack([pieces >> U64(6), pieces & U64(63)], axis=1)].tobytes().decode()
        to = (2 * np.searchsorted(part, np.arange(len(sizes) + 1))).tolist()
        out += [f"{level}:{letters[to[i]:to[i + 1]]}:{letters[to[i + 1]:to[i + 2]]}" for level, i in zip(levels, range(0, len(to), 2))]
    return out


def _shared(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence; each bit of ``open`` is a piece of ``a``."""
    places = {}
    for i, piece in enumerate(a):
        places[piece] = places.get(piece, 0) | 1 << i
    full = still_open = (1 << len(a)) - 1
    for piece in b:
        met = still_open & places.get(piece, 0)
        still_open = (still_open + met | still_open - met) & full
    return len(a) - still_open.bit_count()


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 for those without a common piece or cut more than twice as fine.

    In between, one less the pieces to insert and delete, as a share of all pieces of both.
    """
    if a == b:
        return 1.0
    (m, *of_a), (n, *of_b) = a.split(":"), b.split(":")
    m, n = int(m), int(n)
    if abs(m - n) > 1:
        return 0.0
    x, y = of_a[max(0, n - m)], of_b[max(0, m - n)]
    x, y = ([s[i:i + 2] for i in range(0, len(s), 2)] for s in (x, y))
    return 2 * _shared(x, y) / (len(x) + len(y)) if x and y else 0.0


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text; null counts as empty, and equal texts have equal ones."""
    return pd.Series(fingerprints(pa.array(texts, pa.string())))


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``likeness`` of two columns of fingerprints; null if either is."""
    return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype="float64")


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_EDGES = ", part int, edge string, text string"


def _compared(ids: list, texts: list[str]) -> list[tuple]:
    """A result row per id; ``texts`` has one more, each text's successor being the next one."""
    edited = [text[:len(text) - len(text) // 3] + after[:len(text) // 3] for text, after in zip(texts, texts[1:])]
    own, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
    return [(i, len(text), sha256(e.encode()).hexdigest(), f, g, likeness(f, g), likeness(f, after))
            for i, text, e, f, g, after in zip(ids, texts, edited, own, changed, own[1:])]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints of ``docs`` withstand an edit, and tell unrelated texts apart.

    The last third of each text gives way to the beginning of the next document's, by falling
    ``doc_id``; the first one follows the last. Per row of ``docs``: ``doc_id, n_chars``, the edited text's
    ``edited_sha256``, both fingerprints, and the likeness ``near_edited`` to the edited text and
    ``near_next`` to the next document.

    Documents are sorted in partitions, and only the first and last text of each meet those of
    its neighbours. Null texts count as empty ones. Rows without an id come last; repeated ids
    follow each other in the order of a hash of their text. Very long texts are read whole.
    """
    def row_batches(rows):
        for at in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows[at:at + 1000]], schema)

    names = [c.split()[0] for c in (_RESULT + _EDGES).split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "int": pa.int32()}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in (_RESULT + _EDGES).split(", ")])

    def edge(i, part, kind, text):
        return (i, *[None] * 6, part, kind, text)

    def neighbours(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, texts, part = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)[0].as_py()
            if last is None:
                yield from row_batches([edge(ids[0], part, "first", texts[0])])
            else:
                ids, texts = [last[0], *ids], [last[1], *texts]
            yield from row_batches([(*r, None, None, None) for r in _compared(ids[:-1], texts)])
            last = ids[-1], texts[-1]
        if last is not None:
            yield from row_batches([edge(last[0], part, "last", last[1])])

    def pairs(batches):
        for batch in batches:
            for i, text, after in zip(*[c.to_pylist() for c in batch.columns]):
                yield from row_batches([(*r, None, None, None) for r in _compared([i], [text, after])])

    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text")]
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                  .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
                  .mapInArrow(neighbours, _RESULT + _EDGES), "fingerprints")
    # Two rows for each partition.
    edges = rows.where("edge is not null").groupBy("part").agg(
        *[F.max(F.when(F.col("edge") == e, F.struct("doc_id", "text"))).alias(e) for e in ("first", "last")])
    following = F.coalesce(F.lead("first.text").over(Window.orderBy("part")),
                           F.first("first.text").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)))
    return rows.where("edge is null").union(
        edges.select("last.doc_id", "last.text", following.alias("after")).mapInArrow(pairs, _RESULT + _EDGES)).drop("part", "edge", "text")

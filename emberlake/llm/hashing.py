"""Hashes of words, shingles and byte windows, computed with numpy over many texts at once.

Tasks read Arrow batches; ``text_chunks`` hands them on in pieces that fit the
processor cache, so the working memory of a task depends on its longest text and not on
the batch. All hashes
are fixed by constants: every executor and every run gets the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _rng.integers(0, 2**64, 256, dtype=np.uint64) | U64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
# Letters and digits, and all bytes of characters beyond ASCII.
_IS_PLAIN = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_SHINGLE_FACTORS = _rng.integers(0, 2**64, 64, dtype=np.uint64) | U64(1)

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 1 << 21)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 2**64)
        _inverse_powers = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverse_powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


class RollingHash:
    """Prefix sums over bytes from which the hash of any slice follows in constant time."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _BYTE_CODES):
        self.powers, inverse = _power_tables(len(data) + 1)
        codes = codes[data]
        codes *= inverse[:len(data)]
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes, out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.powers[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each position that has so many left."""
        n = len(self.sums) - size
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix((self.sums[size:] - self.sums[:n]) * self.powers[:n])


@dataclass
class Chunk:
    """Consecutive texts of one batch: their bytes end to end, and where each begins."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> str:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes().decode("utf-8", "replace")


def text_chunks(column: pa.Array, size: int = 1 << 17, texts: int = 512) -> Iterator[Chunk]:
    """The texts of a string column, in pieces of about ``size`` bytes; null is empty."""
    wide = pa.types.is_large_string(column.type)
    n = len(column)
    if not n:
        return
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + n + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        to = min(to, n, at + texts)
        yield Chunk(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """Words of a chunk: byte ranges, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _runs(inside: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of true values; no run crosses one of ``breaks``."""
    n = len(inside)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    inner = breaks[(breaks > 0) & (breaks < n)]
    before[inner] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(n, dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[inner - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def split_words(chunk: Chunk, fold_case: bool = True) -> Words:
    """Runs of anything but blank, tab, line feed, vertical tab, form feed and return."""
    starts, ends = _runs(_IS_WORD[chunk.data], chunk.bounds)
    hashes = RollingHash(chunk.data, _FOLDED_CODES if fold_case else _BYTE_CODES).slices(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, chunk.bounds))


def split_plain_words(chunk: Chunk) -> Words:
    """Runs of letters and digits; case counts as equal."""
    starts, ends = _runs(_IS_PLAIN[chunk.data], chunk.bounds)
    hashes = RollingHash(chunk.data, codes=_FOLDED_CODES).slices(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, chunk.bounds))


def split_lines(chunk: Chunk) -> Words:
    """Non-empty runs between line feeds, hashed as they stand."""
    starts, ends = _runs(chunk.data != 10, chunk.bounds)
    return Words(starts, ends, RollingHash(chunk.data).slices(starts, ends),
                 np.searchsorted(starts, chunk.bounds))


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of values, order included."""
    powers, inverse = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * inverse[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n] * _SHINGLE_FACTORS[0]
    for i in range(1, size):
        out += hashes[i:n + i] * _SHINGLE_FACTORS[i]
    return mix(out)


def shingle_set(words: np.ndarray, windows: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of one text, sorted. ``windows`` are the text's window hashes.

    A text with fewer than ``size`` words has one shingle, the whole sequence; a text
    without words has none.
    """
    if len(words) >= size:
        return distinct(windows)
    return window_hashes(words, len(words)) ^ U64(len(words)) if len(words) else words

"""Words of many texts at once as byte ranges, and the strings of those that are wanted."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from emberlake.llm.hashing import Chunk, RollingHash, _runs

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_set(inside: str) -> np.ndarray:
    """Which of the 256 bytes are characters of ``inside``."""
    out = np.zeros(256, dtype=bool)
    out[[ord(c) for c in inside]] = True
    return out


@dataclass
class Terms:
    """Runs of certain bytes in a chunk, with A-Z in lower case; ``texts`` has each one's text number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray

    def strings(self, at: np.ndarray) -> pa.Array:
        return slice_strings(self.data, self.starts[at], self.ends[at])


def split_terms(chunk: Chunk, inside: np.ndarray) -> Terms:
    data = _LOWER[chunk.data]
    starts, ends = _runs(inside[data], chunk.bounds)
    texts = np.searchsorted(chunk.bounds, starts, side="right") - 1
    return Terms(data, starts, ends, RollingHash(data).slices(starts, ends), texts)


def slice_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as an Arrow string column, without a Python object per string."""
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    picked = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(picked)).cast(pa.string())


def name_hashes(names: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For a column with few distinct names: each row's code, the names, and a hash of each name."""
    coded = names.dictionary_encode()
    known = coded.dictionary
    digests = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in known.to_pylist()]
    return coded.indices.to_numpy(zero_copy_only=False), known, np.array(digests, dtype=np.uint64)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, one place where it stands and how often it occurs."""
    _, first, count = np.unique(keys, return_index=True, return_counts=True)
    return first, count

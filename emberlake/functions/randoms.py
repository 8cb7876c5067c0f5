"""Random columns that depend on a seed and on key columns alone.

``rand`` draws by partition and row, so its numbers change when a table is split or sorted
differently. Here each row's number is a hash of its keys: the same on every run and after a lost
task is run again.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, *keys: str | Column) -> Column:
    """Evenly spread over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(2.0**53)


def normal(seed: int, *keys: str | Column) -> Column:
    """Normally distributed with mean 0 and standard deviation 1."""
    radius = F.sqrt(-2 * F.log(1 - uniform(seed, F.lit("radius"), *keys)))
    return radius * F.cos(2 * math.pi * uniform(seed, F.lit("angle"), *keys))


def _poisson_thresholds(mean: float) -> list[float]:
    """The number drawn is how many of these a uniform number reaches."""
    thresholds, term, total = [], math.exp(-mean), 0.0
    for n in count(1):
        total += term
        if total >= 1 - 2**-53 or (n > mean and term < 2**-53):
            break
        thresholds.append(total)
        term *= mean / n
    return thresholds


def poisson(mean: float, seed: int, *keys: str | Column) -> Column:
    """Whole numbers with a Poisson distribution; made for means up to about 30."""
    drawn = uniform(seed, *keys)
    return reduce(lambda a, b: a + b, [(drawn >= t).cast("int") for t in _poisson_thresholds(mean)], F.lit(0))


def poisson_draws(mean: float, hashes: np.ndarray, draws: int) -> np.ndarray:
    """For each row, the numbers that ``poisson`` gives for the draws 1, 2, ... as a last key.

    ``hashes`` are the rows' ``xxhash64`` of the seed and the keys before it. Thousands of draws a
    row are made in arrays here instead of a row for each.
    """
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = (hashes.astype(np.int64).view(np.uint64) + p5 + np.uint64(4))[:, None] ^ (np.arange(1, draws + 1, dtype=np.uint64) * p1)
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * p2 + p3
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    drawn = (h ^ (h >> np.uint64(32))) >> np.uint64(11)
    steps = np.ceil(np.array(_poisson_thresholds(mean)) * 2.0**53).astype(np.uint64)
    return np.searchsorted(steps, drawn.ravel(), side="right").reshape(drawn.shape)

"""Lloyd's k-means from given starting centres, as a loop of DataFrame aggregations.

``pyspark.ml`` KMeans chooses its own starting centres; these jobs need fixed seeds,
integer means or a custom stop rule. Points are first collapsed to distinct
coordinates with a weight, so each round aggregates one row per distinct point. Only
the k centres travel to the driver per round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_centre(coords: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance; ties go to the lowest index."""
    cands = []
    for i, c in enumerate(centres):
        d = None
        for name, v in zip(coords, c):
            term = F.pow(F.col(name) - F.lit(float(v)), 2)
            d = term if d is None else d + term
        cands.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*cands))["i"]


def weighted_points(points: DataFrame, coords: Sequence[str]) -> DataFrame:
    """Distinct coordinates with their multiplicity ``_w``."""
    return points.groupBy(*coords).agg(F.count(F.lit(1)).alias("_w"))


def lloyd(points: DataFrame, coords: Sequence[str], centres: Sequence[Sequence[float]],
          max_rounds: int | None, tol: float, strict: bool = False,
          integer_means: bool = False) -> tuple[list[list[float]], int, bool]:
    """Run Lloyd rounds from ``centres`` over weighted points (columns ``coords`` and ``_w``).

    A round assigns every point to its nearest centre and moves each centre to its
    members' mean (truncated to an integer when ``integer_means``); an empty cluster
    keeps its centre. Stops when the summed squared movement is at most ``tol`` (below
    it when ``strict``) or after ``max_rounds``, if that is given. Returns (centres, rounds, converged).
    """
    centres = [list(map(float, c)) for c in centres]
    pts = points.checkpoint()
    rounds, converged = 0, False
    while max_rounds is None or rounds < max_rounds:
        assigned = pts.withColumn("_c", nearest_centre(coords, centres))
        aggs = [F.sum(F.col(c) * F.col("_w")).alias(f"_s{j}") for j, c in enumerate(coords)]
        rows = assigned.groupBy("_c").agg(F.sum("_w").alias("_n"), *aggs).collect()
        new = [list(c) for c in centres]
        for r in rows:
            n = r["_n"]
            for j in range(len(coords)):
                s = r[f"_s{j}"]
                new[r["_c"]][j] = float(int(s) // int(n)) if integer_means else s / n
        move = sum((a - b) ** 2 for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
        centres = new
        rounds += 1
        if (move < tol) if strict else (move <= tol):
            converged = True
            break
    return centres, rounds, converged


def assign(points: DataFrame, coords: Sequence[str], centres: Sequence[Sequence[float]],
           name: str = "cluster") -> DataFrame:
    """Adds the nearest centre's index as ``name``."""
    return points.withColumn(name, nearest_centre(coords, centres))

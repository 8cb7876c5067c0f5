"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.tables import checkpointed


def _fingerprint(edges: DataFrame):
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).collect()[0]
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another one.

    ``edges`` has integer columns ``a`` and ``b``; loops, repeats and nulls are ignored. The
    component is its smallest node. Large-star links every larger neighbour of a node to
    the smallest one around it, small-star does so with the smaller neighbours; both keep
    the components and together they end in stars after about log(n) rounds. The minimum
    of a node's neighbours is combined before the shuffle, and rows of a busy node are
    joined to one row, which adaptive execution can split, so no task holds a component.
    """
    e = checkpointed(edges.where(F.col("a") != F.col("b"))
                     .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = _fingerprint(e)
    while before[0]:
        both = e.union(e.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        e = checkpointed(large.join(least, "u").where(F.col("v") != F.col("m"))
                         .select(F.col("v").alias("u"), F.col("m").alias("v"))
                         .union(least.select("u", F.col("m").alias("v"))).distinct())
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    return (e.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))

"""Connected groups from shared buckets, without listing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.components import connected_components
from emberlake.llm.tables import checkpointed, stored


def linked_groups(entries: DataFrame, prints: DataFrame, near: Callable[[str, str], Column],
                  details: Callable[[DataFrame], DataFrame], linked: Callable[[str, str], Column]) -> DataFrame:
    """``node, component`` of nodes linked through pairs that share a bucket.

    ``entries`` holds ``bucket, node``; ``prints`` has one row per node with ``node`` and its
    fingerprint in ``sign``. ``near(s, t)`` is a cheap condition on two fingerprint columns,
    true for every link. ``details`` gives ``node, full`` for a table of nodes, and
    ``linked(x, y)`` decides on two of these.

    First every node is compared with two nodes of each of its buckets, the smallest and the
    largest. That is linear in the entries and joins large groups of near copies. Only where a bucket still holds nodes of different
    components are those compared across components. So every pair in a bucket is either
    compared or already connected, and no link is lost. Fingerprints are compared inside that
    join, which adaptive execution can split where a bucket is large.
    """
    # Dealt by bucket once, for the heads and for the join with them.
    entries = entries.repartition("bucket")
    heads = (entries.groupBy("bucket")
             .agg(F.min("node").alias("head"), F.max("node").alias("other")).where("head < other"))
    shared = stored(entries.join(heads.hint("shuffle_hash"), "bucket"), "buckets")
    tried = (shared.select("node", F.explode(F.array("head", "other")).alias("head")).where("node != head")
             .select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct())
    firsts = checkpointed(tried.join(prints.toDF("a", "s"), "a").join(prints.toDF("b", "t"), "b")
                          .where(near("s", "t")).select("a", "b"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        full = stored(details(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), "candidates")
        return (pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b")
                .where(linked("x", "y")).select("a", "b"))

    groups = connected_components(confirmed(firsts))

    placed = (shared.select("bucket", "node").join(groups, "node", "left")
              .select("bucket", "node", F.coalesce("component", "node").alias("component")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("bucket"))
    rest = placed.join(mixed, "bucket").join(prints, "node").select("bucket", "node", "component", "sign")
    one, two = rest.toDF("bucket", "a", "_a", "s"), rest.toDF("bucket", "b", "_b", "t")
    across = checkpointed(one.join(two, "bucket").where((F.col("_a") < F.col("_b")) & near("s", "t"))
                          .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if across.isEmpty():
        return groups
    return connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
                                .union(confirmed(across)))

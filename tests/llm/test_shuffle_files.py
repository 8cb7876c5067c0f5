"""Steps that save their result leave no shuffle files behind, and deal bucket entries once."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from emberlake.llm.buckets import linked_groups
from emberlake.llm.tables import checkpointed, stored


def _shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for folder in folders for f in glob.glob(f"{folder}/**/shuffle_*.data", recursive=True) if os.path.getsize(f)}


def test_saved_steps_leave_no_shuffle_files(spark):
    spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().collect()
    before = _shuffle_files(spark)
    assert before
    counts = spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count()
    for save in (lambda df: stored(df, "counts"), checkpointed):
        assert save(counts).agg(F.sum("count")).first()[0] == 1000
    kept = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    assert kept == "false"
    # Only the sums over the saved tables, which are not saved themselves, may have left a file for each task.
    assert len(_shuffle_files(spark) - before) <= 2 * 8


def test_bucket_entries_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    entries = (spark.range(0, 40, 1, 2).select((F.col("id") % 10).alias("bucket"), F.col("id").alias("node"))
               .mapInArrow(run, "bucket long, node long"))
    prints = spark.range(40).select(F.col("id").alias("node"), F.lit(0).alias("sign"))
    groups = linked_groups(entries, prints, lambda s, t: F.col(s) == F.col(t),
                           lambda wanted: wanted.select("node", F.lit("x").alias("full")), lambda x, y: F.col(x) == F.col(y))
    assert {(r.node, r.component) for r in groups.collect()} == {(i, i % 10) for i in range(40)}
    assert computed.value == 40

"""Generic DataFrame operators used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest derived table that is broadcast to every executor (rows).
BROADCAST_ROW_LIMIT = 200_000
# Rows that one task sorts or holds in a hash table.
ROWS_PER_TASK = 500_000


def partitions_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """How many partitions keep the tasks over ``df`` small, or None if the session's number does.

    The session's number of shuffle partitions is fixed, so that without this the memory of a
    task grows with the table. Counting rows only reads the footers of Parquet and ORC files.
    """
    wanted = -(-df.count() // rows_per_task)
    return wanted if wanted > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def spread(df: DataFrame, partitions: int | None, *columns: str) -> DataFrame:
    """``df`` hash-partitioned by ``columns``, into as many partitions as ``partitions_for`` told."""
    return df.repartition(partitions, *columns) if partitions else df.repartition(*columns)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned unmarked and
    joins by shuffle, where adaptive execution can still split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dedupe_clustered(df: DataFrame, cluster_col: str, partitions: int | None = None) -> DataFrame:
    """Exact repeated rows kept once, hash-partitioned by ``cluster_col``.

    Rows sharing a key are whole copies in these feeds, so deduplicating whole rows is
    the same as keeping one row per key, and it runs as a hash aggregation on all
    columns. Partitioning by the later join key first means the join reuses the same
    exchange, so the table is shuffled once instead of twice.
    """
    return spread(df, partitions, cluster_col).distinct()


def null_safe_subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right``; other left duplicates survive.

    This is the classic pair-bag subtraction: unlike ``exceptAll`` every copy of a
    matching row goes, and unlike ``subtract`` the surviving copies are kept. Nulls
    compare equal.
    """
    cond = None
    for c in left.columns:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left_anti")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def number_within_key(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                      name: str = "seq") -> DataFrame:
    """Add a 1-based position of each row within its ``key``, ordered by ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (for example the hour
    of a timestamp that leads the order). Rows are numbered inside each (key, bucket)
    slice, and each slice is offset by the row counts of the key's earlier slices, which
    come from a small per-slice summary. A key holding a large share of all rows is
    therefore spread over many tasks instead of landing in one.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = b.withColumn("_local", F.row_number().over(w))
    return (local.join(offsets, [key, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_offset", "_local"))


def running_sums_descending(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                            partitions: int | None = None) -> DataFrame:
    """Adds ``cum_<c>``: the sum of ``c`` over all rows whose ``order_col`` is >= this row's.

    ``order_col`` should be unique (pre-aggregate ties first). The table is
    range-partitioned on the order, written to the checkpoint directory so both passes
    see the same partitions, and summed inside each partition with pandas; each
    partition's offset comes from a small per-partition total. Rows carry the number of their
    partition, so the result can be united with others. No step puts the whole table in
    one task.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(order_col).desc())
              .sortWithinPartitions(F.col(order_col).desc())
              .withColumn("_p", F.spark_partition_id()).checkpoint())
    totals = (ranged.groupBy("_p")
              .agg(*[F.sum(c).alias(c) for c in sum_cols]).collect())
    by_part = {r["_p"]: r for r in totals}
    offsets, acc = {}, {c: 0.0 for c in sum_cols}
    for p in sorted(by_part):
        offsets[p] = dict(acc)
        for c in sum_cols:
            acc[c] += float(by_part[p][c] or 0.0)
    schema = StructType(df.schema.fields + [StructField(f"cum_{c}", DoubleType()) for c in sum_cols])

    def run(batches):
        base = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            base = dict(offsets[pdf["_p"].iloc[0]]) if base is None else base
            pdf = pdf.drop(columns="_p")
            for c in sum_cols:
                cs = pdf[c].astype("float64").cumsum() + base[c]
                base[c] = float(cs.iloc[-1])
                pdf[f"cum_{c}"] = cs
            yield pdf

    return ranged.mapInPandas(run, schema)

"""Positions and running totals over a whole sorted table, and pairing rows by position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position",
                   running: Mapping[str, str] | None = None) -> DataFrame:
    """Adds ``name``, each row's place from 1 in ``order``, without gaps.

    ``running`` maps new columns to the columns whose sum up to and with this row they hold; their sums are
    exact for whole numbers and decimals. Where ``order`` leaves ties, their places may differ between runs.

    The table is split into ranges and numbered in each; what lies before a range comes from
    one row of totals per range. Ranges are checkpointed, for they could fall otherwise if a lost task were run again.
    """
    running = running or {}
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_sum_{new}") for new, c in running.items()])
    offsets = totals.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in totals.columns[1:]])
    within = Window.partitionBy("_range").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumns({name: F.row_number().over(within),
                                   **{new: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for new, c in running.items()}})
    return (numbered.join(offsets, "_range")
            .withColumns({name: (F.col(name) + F.col("_rows")).cast("bigint"),
                          **{new: F.col(new) + F.col(f"_sum_{new}") for new in running}})
            .select(*df.columns, name, *running))


def zip_by_position(left: DataFrame, left_order: Sequence[str], right: DataFrame, right_order: Sequence[str]) -> DataFrame:
    """The first row of ``left`` beside the first of ``right``, and so on, to the end of the shorter table."""
    return (with_positions(left, left_order, "_position").join(with_positions(right, right_order, "_position"), "_position")
            .drop("_position"))

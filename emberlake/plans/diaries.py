"""How people spend their day, from a survey with one column of minutes per activity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.sources.tables import read_table

# Beginnings of activity columns by purpose; the longest that fits decides.
PURPOSES = {
    "primary_needs": ("t01", "t03", "t11", "t1801", "t1803"),
    "work": ("t05", "t1805"),
    "other": ("t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18"),
}


def activity_columns(names: Sequence[str]) -> dict[str, list[str]]:
    """The activity columns among ``names`` by purpose; other columns are left out."""
    found: dict[str, list[str]] = {purpose: [] for purpose in PURPOSES}
    for name in names:
        fits = [(len(start), purpose) for purpose, starts in PURPOSES.items() for start in starts if name.startswith(start)]
        if fits:
            found[max(fits)[1]].append(name)
    return found


def respondent_hours(diaries: DataFrame) -> DataFrame:
    """``working, sex, age`` and the hours for each purpose, a row per respondent.

    People outside the labour force (status 5) are left out. Those at work or only absent count as
    working, all others, unknown status included, as not working. Missing minutes count as 0.
    """
    def hours(columns: list[str]) -> Column:
        return reduce(lambda x, y: x + y, [F.coalesce(c, F.lit(0)) for c in columns], F.lit(0)) / 60

    groups = activity_columns(diaries.columns)
    return diaries.where("telfs <= 4").select(
        F.when(F.col("telfs").between(1, 2), "working").otherwise("not working").alias("working"),
        F.when(F.col("tesex") == 1, "male").otherwise("female").alias("sex"),
        F.when(F.col("teage").between(15, 22), "young").when(F.col("teage").between(23, 55), "active")
        .otherwise("elder").alias("age"),
        *[hours(columns).alias(purpose) for purpose, columns in groups.items()])


def time_use_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours a day for needs, work and the rest, by work status, sex and age band."""
    return (respondent_hours(read_table(spark, data_dir, "time_use")).groupBy("working", "sex", "age")
            .agg(*[F.round(F.avg(purpose), 1).alias(purpose) for purpose in PURPOSES])
            .orderBy("working", "sex", "age"))

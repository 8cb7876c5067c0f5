"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.session import shuffles_dropped, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder, and read back.

    Later steps read the files instead of computing the rows again, also after executors
    are lost.
    """
    path = work_dir(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its past, without the shuffle files that led to it."""
    with shuffles_dropped(df.sparkSession):
        return df.checkpoint()


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with underscores added where ``df`` has a column of that name, whatever its case."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def all_columns(df: DataFrame) -> list[Column]:
    """Every column by its exact name, also one with a dot in it."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]

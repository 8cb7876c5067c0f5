"""Session-level helpers: where jobs keep intermediate files and side results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint directory for one job run.

    The checkpoint directory is the shared folder the cluster names in
    ``spark.checkpoint.dir``; every executor can read and write it, so files written
    here survive the loss of any one executor.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no checkpoint directory set: call spark.sparkContext.setCheckpointDir(shared_path)")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Inside, shuffle files go as soon as the action that wrote them ends.

    Spark keeps them otherwise until the driver collects its garbage, so a job of many steps
    holds those of all steps on disk at once. For actions that save their result.
    """
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh work folder, and read back from there."""
    path = work_dir(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Saves a side result of a job and offers it as the temporary view ``name``.

    ``spark.table(name)`` reads it for as long as the session lives; a later run of the job
    replaces the view.
    """
    out = saved(df, name)
    out.createOrReplaceTempView(name)
    return out


def publish_measures(spark: SparkSession, name: str, measures: dict[str, float]) -> DataFrame:
    """Publishes numbers by name, as rows of ``measure, value``."""
    rows = [(k, None if v is None else float(v)) for k, v in measures.items()]
    return publish(spark.createDataFrame(rows, "measure string, value double"), name)

"""From raw documents to a training corpus, in five stages.

``run(spark, data_dir)`` reads ``documents``, ``labels`` and ``benchmark`` from ``data_dir``. Each
stage's result is written to the folder that all executors share, and the next stage reads
it from there, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.llm.decontamination import without_leaks
from emberlake.llm.fuzzy_lines import drop_repeated_lines
from emberlake.llm.mixing import mixed_documents
from emberlake.llm.near_duplicates import one_per_group
from emberlake.llm.quality_votes import fit_quality, good_documents
from emberlake.llm.tables import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose nearest labelled neighbours are mostly of low quality."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    return good_documents(docs, fit_quality(docs, labels))


def drop_line_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that nearly repeat a line of an earlier document or place."""
    return drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and cuts sources to their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("keep good text", keep_good_text),
    ("drop line copies", drop_line_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix to weights", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus that the stages make of the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

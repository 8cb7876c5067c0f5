"""The operators applied to the ``documents`` table, with small results per document.

Each job takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.collocations import collocations
from emberlake.llm.decontamination import contaminated
from emberlake.llm.fuzzy_lines import repeated_lines
from emberlake.llm.language_id import fit_languages, predict_languages
from emberlake.llm.license_scan import find_licenses
from emberlake.llm.mixing import mix_sources
from emberlake.llm.near_duplicates import near_duplicates
from emberlake.llm.piecewise_hashes import compare_with_edits
from emberlake.llm.quality_rules import judge_quality
from emberlake.llm.quality_votes import fit_quality, score_quality
from emberlake.llm.repeated_passages import remove_repeated_passages
from emberlake.llm.secret_scan import KINDS, scan_secrets
from emberlake.llm.source_audit import audit_sources


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Rows that a model is tested on and never learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with its license, place and wording differences."""
    return find_licenses(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the similarity of the passage."""
    return contaminated(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark")).drop("text_hash")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out for testing."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where(~_held_out(3, 1)).select("doc_id", "quality")
    model = fit_quality(docs, labels)
    return (score_quality(docs, model, ["doc_id"])
            .select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document is in, and the one to keep of each."""
    return near_duplicates(_read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that sources reach their target weights."""
    return mix_sources(_read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out for testing."""
    docs = _read(spark, data_dir, "documents")
    model = fit_languages(docs.where(~_held_out(4, 2)).select("doc_id", "text", "lang"))
    return predict_languages(docs, model, ["doc_id"]).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that quality rules use, and whether each document passes them."""
    return judge_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of credentials in every document, without the credentials."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda i: F.size(F.filter("direct", lambda s: s["kind"] == i)).cast("long")
    return scan_secrets(_read(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id", *[of(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(joined("direct").cast("binary"), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def repeated_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with lines that nearly repeat earlier ones, and the numbers of those lines."""
    return repeated_lines(_read(spark, data_dir, "documents")).select(
        "doc_id", F.size("removed").cast("long").alias("n_removed"), "removed")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without its long repeated passages, as a digest."""
    return remove_repeated_passages(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def firm_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return collocations(_read(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of a language are apart, and the terms that set each one off."""
    return audit_sources(_read(spark, data_dir, "documents"))


def edit_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to another document."""
    return compare_with_edits(_read(spark, data_dir, "documents"))

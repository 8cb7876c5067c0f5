"""Streaming text scoring with a model trained beforehand in batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.plans.models import labelled_documents, naive_bayes_pipeline, text_tokens
from emberlake.session import work_dir
from emberlake.sources.tables import SCHEMAS
from emberlake.streaming.logs import run_to_end


def train_polarity_model(spark: SparkSession, data_dir: str, path: str) -> str:
    """Fit naive Bayes on all labelled documents and save it to ``path``."""
    data = labelled_documents(spark, data_dir).withColumn("tokens", text_tokens())
    naive_bayes_pipeline().fit(data).write().overwrite().save(path)
    return path


def keyword_filter(docs: DataFrame, lang: str, keywords: Sequence[str]) -> DataFrame:
    text = F.lower(F.col("text"))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | text.contains(k.lower())
    return docs.where((F.col("lang") == lang) & F.col("text").isNotNull() & hit)


def score(model: PipelineModel, docs: DataFrame) -> DataFrame:
    scored = model.transform(docs.withColumn("tokens", text_tokens()))
    return scored.select("doc_id", "prediction", vector_to_array("probability")[1].alias("probability"))


def stream_document_scoring(spark: SparkSession, data_dir: str, source_dir: str,
                            keywords: Sequence[str] = ("data",), lang: str = "en",
                            state_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Documents arriving as Parquet files in ``source_dir``, filtered by language and
    keywords, scored by a model trained on the labelled documents of ``data_dir``."""
    base = state_dir or work_dir(spark, "document-scoring")
    model_path = train_polarity_model(spark, data_dir, f"{base}/model")
    model = PipelineModel.load(model_path)
    docs = (spark.readStream.schema(SCHEMAS["documents"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))
    scored = score(model, keyword_filter(docs, lang, keywords))
    run_to_end(scored.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
               .option("path", f"{base}/out"))
    return spark.read.parquet(f"{base}/out")

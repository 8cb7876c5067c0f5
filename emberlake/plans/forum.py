"""Q&A forum jobs: best answers, clustering questions by language and score, sampling.

Questions and answers are joined through an aggregate of answers per question, so a
question with many answers contributes one row to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.operators.kmeans import assign, lloyd, weighted_points
from emberlake.plans.text import LANGUAGES
from emberlake.session import publish
from emberlake.sources.tables import read_table

# Spacing between languages on the x axis of the question vectors.
LANGUAGE_SPREAD = 50_000


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts").distinct()


def question_best_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest answer score per answered question, floored at 0, with the question's tag."""
    p = posts(spark, data_dir)
    best = (p.where(F.col("post_type") == 2).groupBy(F.col("parent_id").alias("question_id"))
            .agg(F.max("score").alias("_best")))
    questions = p.where(F.col("post_type") == 1).select(F.col("post_id").alias("question_id"), "tag")
    return (questions.join(best, "question_id")
            .select("question_id", "tag", F.greatest(F.col("_best"), F.lit(0)).alias("high_score")))


QUESTION_BEST_ANSWER_SQL = """
WITH p AS (SELECT DISTINCT * FROM posts)
SELECT q.post_id AS question_id, q.tag, greatest(max(a.score), 0) AS high_score
FROM p q JOIN p a ON a.parent_id = q.post_id AND a.post_type = 2
WHERE q.post_type = 1 GROUP BY 1, 2
"""


def question_vectors(spark: SparkSession, data_dir: str,
                     languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """question_id, lang_index, x = index * spread, y = high score, for known languages."""
    idx = F.array_position(F.array(*[F.lit(n) for n in languages]), F.col("tag")) - 1
    return (question_best_answer(spark, data_dir).where(F.col("tag").isin(list(languages)))
            .select("question_id", idx.cast("int").alias("lang_index"),
                    (idx * LANGUAGE_SPREAD).cast("int").alias("x"), F.col("high_score").cast("int").alias("y")))


def _initial_centres(vectors: DataFrame, per_language: int, seed: int) -> list[list[float]]:
    """``per_language`` vectors of each language chosen by a seeded hash.

    The row-number filter is planned as a group limit, so each task keeps only its own
    top rows per language before the shuffle, however popular a language is.
    """
    w = Window.partitionBy("lang_index").orderBy(F.xxhash64(F.lit(seed), "question_id"), "question_id")
    picked = (vectors.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_language)
              .select("lang_index", "_r", "x", "y").collect())
    picked.sort(key=lambda r: (r["lang_index"], r["_r"]))
    return [[float(r["x"]), float(r["y"])] for r in picked]


def posting_clustering(spark: SparkSession, data_dir: str, per_language: int = 3,
                       tol: float = 20.0, max_rounds: int = 120, seed: int = 42):
    """(vectors, centres, rounds, converged) of the question clustering."""
    vectors = question_vectors(spark, data_dir)
    coords = ["x", "y"]
    init = _initial_centres(vectors, per_language, seed)
    weighted = weighted_points(vectors, coords)
    centres, rounds, converged = lloyd(weighted, coords, init, max_rounds, tol, strict=True,
                                       integer_means=True)
    return vectors, [[int(a), int(b)] for a, b in centres], rounds, converged


def _with_centres(spark: SparkSession, vectors: DataFrame, centres) -> DataFrame:
    cdf = spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(centres)],
                                "cluster int, centre_x int, centre_y int")
    return assign(vectors, ["x", "y"], centres).join(F.broadcast(cdf), "cluster")


def posting_clusters(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each answered question of a known language with its cluster and centre.

    View: ``posting_cluster_run``, the rounds run and whether the centres came to rest.
    """
    vectors, centres, rounds, converged = posting_clustering(spark, data_dir, seed=seed)
    publish(spark.createDataFrame([(rounds, converged)], "rounds int, converged boolean"), "posting_cluster_run")
    return _with_centres(spark, vectors, centres).select(
        "question_id", "x", "y", "cluster", "centre_x", "centre_y")


def posting_cluster_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Per non-empty cluster: dominant language, its share, size and median score."""
    vectors, centres, _, _ = posting_clustering(spark, data_dir, seed=seed)
    members = _with_centres(spark, vectors, centres)
    per_lang = members.groupBy("cluster", "centre_x", "centre_y", "lang_index").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile("y", 0.5).alias("_median"))
    top = per_lang.groupBy("cluster", "centre_x", "centre_y").agg(
        F.sum("_n").alias("size"),
        F.min(F.struct((-F.col("_n")).alias("neg"), "lang_index", "_median")).alias("_top"))
    langs = F.array(*[F.lit(n) for n in LANGUAGES])
    return (top.select("centre_x", "centre_y",
                       F.element_at(langs, F.col("_top.lang_index") + 1).alias("language"),
                       F.floor(-F.col("_top.neg") * 100 / F.col("size") + 0.5).cast("int").alias("percent"),
                       "size", F.floor(F.col("_top._median")).cast("int").alias("median_score"))
            .orderBy("median_score"))


def sample_posts_per_tag(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Exactly min(k, n) questions per tag, picked by a seeded hash of the post id.

    The choice depends only on the seed and the post id, so it is the same for any
    partitioning; the per-tag limit is applied map-side before the shuffle.
    """
    q = posts(spark, data_dir).where((F.col("post_type") == 1) & F.col("tag").isNotNull())
    w = Window.partitionBy("tag").orderBy(F.xxhash64(F.lit(seed), "post_id"), "post_id")
    return (q.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("tag", "post_id", "score"))

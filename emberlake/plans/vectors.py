"""Embedding-vector jobs: column statistics, correlation, matrix forms, scaling, PCA,
outliers, clustering and classification.

Vectors stay distributed as ``array<double>`` or ML vectors; only per-dimension results
(d numbers, a d-by-d matrix, k centres) are brought to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, MinMaxScaler, Normalizer, PCA, StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators.frames import top_k
from emberlake.session import publish, publish_measures, saved
from emberlake.sources.tables import read_table


def vector_dimension(emb: DataFrame) -> int | None:
    """The most common vector length (ties to the longer one)."""
    row = (emb.where(F.col("embedding").isNotNull())
           .groupBy(F.size("embedding").alias("d")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("d").desc()).first())
    return None if row is None else int(row["d"])


def vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """(vec_id, v array<double>, label) of well-formed vectors, and their dimension."""
    emb = read_table(spark, data_dir, "embeddings")
    d = vector_dimension(emb) or 0
    v = (emb.where(F.col("embedding").isNotNull() & (F.size("embedding") == d)
                   & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)))
         .select("vec_id", F.col("embedding").cast("array<double>").alias("v"), "label"))
    return v, d


def embedding_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: min, max, mean, sample variance, non-zeros, L1 and L2 norms, count."""
    v, _ = vectors(spark, data_dir)
    cells = v.select(F.posexplode("v").alias("dim", "x"))
    return (cells.groupBy(F.col("dim").cast("int").alias("dim"))
            .agg(F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("mean"),
                 F.var_samp("x").alias("variance"), F.count_if(F.col("x") != 0).alias("nonzeros"),
                 F.sum(F.abs("x")).alias("l1"), F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("l2"),
                 F.count(F.lit(1)).alias("count")))


EMBEDDING_COLUMN_STATS_SQL = """
WITH e AS (SELECT * FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64),
c AS (SELECT CAST(i - 1 AS INT) AS dim, CAST(embedding[i] AS DOUBLE) AS x FROM e, range(1, 65) t(i))
SELECT dim, min(x) AS min, max(x) AS max, avg(x) AS mean, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0) AS nonzeros, sum(abs(x)) AS l1, sqrt(sum(x * x)) AS l2, count(*) AS count
FROM c GROUP BY 1
"""


def _as_ml(v: DataFrame) -> DataFrame:
    return v.withColumn("features", array_to_vector("v"))


def embedding_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of every pair of dimensions, as (method, i, j, r).

    ``r`` is null where a dimension is constant.
    """
    v, _ = vectors(spark, data_dir)
    feats = _as_ml(v).select("features")
    lo, hi = feats.select(Summarizer.min(F.col("features")), Summarizer.max(F.col("features"))).first()
    constant = lo.toArray() == hi.toArray()
    rows = []
    for method in ("pearson", "spearman"):
        m = Correlation.corr(feats, "features", method).first()[0].toArray()
        for i in range(m.shape[0]):
            for j in range(m.shape[1]):
                r = float(m[i, j])
                rows.append((method, i, j, None if np.isnan(r) or constant[i] or constant[j] else r))
    return spark.createDataFrame(rows, "method string, i int, j int, r double")


def embedding_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries (i = vec_id, j = position, value) of the embedding matrix.

    Views: ``embedding_matrix_shape`` (rows, columns) and ``embedding_matrix_rows``, the matrix
    as one array per vector.
    """
    publish(matrix_shape(spark, data_dir), "embedding_matrix_shape")
    matrix_rows(spark, data_dir).createOrReplaceTempView("embedding_matrix_rows")
    emb = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
    cells = emb.select(F.col("vec_id").alias("i"), F.posexplode("embedding").alias("j", "value"))
    return (cells.where(F.col("value").isNotNull() & (F.col("value") != 0))
            .select("i", F.col("j").cast("int").alias("j"), F.col("value").cast("double").alias("value")))


EMBEDDING_MATRIX_ENTRIES_SQL = """
SELECT * FROM (
  SELECT vec_id AS i, CAST(j - 1 AS INT) AS j, CAST(embedding[j] AS DOUBLE) AS value
  FROM embeddings e, generate_series(1, len(e.embedding)) t(j) WHERE embedding IS NOT NULL)
WHERE value <> 0
"""


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rows, columns`` of the embedding matrix: max vec_id + 1 and the longest vector."""
    return read_table(spark, data_dir, "embeddings").agg(
        F.coalesce(F.max("vec_id") + 1, F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.max(F.when(F.col("embedding").isNotNull(), F.size("embedding"))), F.lit(0)).alias("columns"))


def matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row form of the matrix: one (vec_id, array<double>) per vector."""
    emb = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
    return emb.select("vec_id", F.col("embedding").cast("array<double>").alias("row"))


def embedding_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-L1, standard-score and [-1, 1] scalings of each vector (Spark ML scalers)."""
    v, _ = vectors(spark, data_dir)
    x = _as_ml(v)
    x = Normalizer(p=1.0, inputCol="features", outputCol="_l1").transform(x)
    x = StandardScaler(withMean=True, withStd=True, inputCol="features", outputCol="_std").fit(x).transform(x)
    x = MinMaxScaler(min=-1.0, max=1.0, inputCol="features", outputCol="_mm").fit(x).transform(x)
    return x.select("vec_id", vector_to_array("_l1").alias("l1"), vector_to_array("_std").alias("standard"),
                    vector_to_array("_mm").alias("minmax"))


def embedding_pca(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Projection of each raw vector on the top ``k`` principal components."""
    v, _ = vectors(spark, data_dir)
    x = _as_ml(v)
    model = PCA(k=k, inputCol="features", outputCol="_pc").fit(x)
    return model.transform(x).select("vec_id", vector_to_array("_pc").alias("pc"))


def embedding_outliers(spark: SparkSession, data_dir: str, dims=(0, 1, 2), remove: int = 2) -> DataFrame:
    """Squared Mahalanobis scores on standardised dimensions, the ``remove`` highest dropped.

    Means, deviations and correlations come from one aggregation; the small correlation
    matrix is inverted on the driver and the score is a column expression. View:
    ``removed_embeddings``, the dropped rows with their scores.
    """
    scored = mahalanobis_scores(spark, data_dir, dims)
    worst = publish(top_k(scored, remove, [F.col("score").desc(), F.col("vec_id").desc()]), "removed_embeddings")
    return scored.join(F.broadcast(worst.select("vec_id")), "vec_id", "left_anti")


def mahalanobis_scores(spark: SparkSession, data_dir: str, dims=(0, 1, 2)) -> DataFrame:
    v, _ = vectors(spark, data_dir)
    cols = [F.col("v")[d].alias(f"x{i}") for i, d in enumerate(dims)]
    x = v.select("vec_id", *cols)
    k = len(dims)
    aggs = [F.avg(f"x{i}").alias(f"m{i}") for i in range(k)]
    aggs += [F.stddev_samp(f"x{i}").alias(f"s{i}") for i in range(k)]
    aggs += [F.corr(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i in range(k) for j in range(i + 1, k)]
    st = x.agg(*aggs).first()
    corr = np.eye(k)
    for i in range(k):
        for j in range(i + 1, k):
            corr[i, j] = corr[j, i] = st[f"c{i}_{j}"]
    inv = np.linalg.inv(corr)
    z = [(F.col(f"x{i}") - F.lit(st[f"m{i}"])) / F.lit(st[f"s{i}"]) for i in range(k)]
    score = None
    for i in range(k):
        for j in range(k):
            t = F.lit(float(inv[i, j])) * z[i] * z[j]
            score = t if score is None else score + t
    return x.select("vec_id", score.alias("score"))


def embedding_kmeans(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 10,
                     seed: int = 42) -> DataFrame:
    """Spark ML k-means; each vector with its cluster and Euclidean distance to the centre.

    Views: ``embedding_centres`` (cluster, centre) and ``embedding_cluster_measures``
    (within-cluster sum of squares).
    """
    v, _ = vectors(spark, data_dir)
    x = _as_ml(v)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster").fit(x)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    table = F.array(*[F.array(*[F.lit(c) for c in centre]) for centre in centres])
    assigned = model.transform(x)
    centre = F.element_at(table, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with("v", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, t: s + t))
    out = saved(assigned.select("vec_id", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance")), "vector-clusters")
    publish(spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>"), "embedding_centres")
    squares = out.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0]
    publish_measures(spark, "embedding_cluster_measures", {"within_cluster_sum_of_squares": squares})
    return out


def embedding_label_classifier(spark: SparkSession, data_dir: str, max_iter: int = 10,
                               train_share: int = 7) -> DataFrame:
    """Multinomial logistic regression of the label on the vector; held-out predictions.

    View: ``embedding_label_measures`` (weighted F1 and accuracy).
    """
    v, _ = vectors(spark, data_dir)
    x = _as_ml(v.where(F.col("label").isNotNull())).withColumn("label_text", F.col("label").cast("string"))
    train = x.where(F.pmod("vec_id", F.lit(10)) < train_share)
    test = x.where(F.pmod("vec_id", F.lit(10)) >= train_share)
    indexer = StringIndexer(inputCol="label_text", outputCol="_y").fit(train)
    lr = LogisticRegression(maxIter=max_iter, family="multinomial", featuresCol="features", labelCol="_y")
    model = lr.fit(indexer.transform(train))
    back = IndexToString(inputCol="prediction", outputCol="_pred", labels=indexer.labels)
    scored = back.transform(model.transform(indexer.transform(test)))
    out = saved(scored.select("vec_id", "label", F.col("_pred").cast("int").alias("prediction")), "vector-labels")
    publish_measures(spark, "embedding_label_measures", classifier_metrics(out))
    return out


def classifier_metrics(predictions: DataFrame) -> dict[str, float]:
    """Weighted F1 and accuracy of (label, prediction), reported by name."""
    p = predictions.select(F.col("label").cast("double").alias("label"),
                           F.col("prediction").cast("double").alias("prediction"))
    out = {}
    for metric in ("weightedFMeasure", "accuracy"):
        out[metric] = MulticlassClassificationEvaluator(metricName=metric).evaluate(p)
    return {"weighted_f1": out["weightedFMeasure"], "accuracy": out["accuracy"]}

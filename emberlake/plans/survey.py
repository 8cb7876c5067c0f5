"""The time-use survey: who does what, and what a diary tells about a person's work status."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.session import work_dir
from emberlake.sources.tables import read_table
from emberlake.sources.whole_files import header_columns

ACTIVITY = re.compile(r"t\d{6}")


def activity_participation(spark: SparkSession, path: str) -> DataFrame:
    """How many respondents do each activity, and how long, over everyone and over those who do it.

    Reads comma-separated files with a header. Their columns are known only from it: the first is
    text, all others are numbers.
    """
    first, *others = header_columns(spark, path)
    schema = ", ".join([f"`{first}` string", *[f"`{c}` double" for c in others]])
    minutes = (spark.read.schema(schema).csv(path, header=True)
               .unpivot([], [c for c in others if ACTIVITY.fullmatch(c)], "activity", "minutes"))
    done = F.col("minutes") > 0
    return minutes.groupBy("activity").agg(
        F.count_if(done).alias("participants"), (F.count_if(done) / F.count(F.lit(1))).alias("participation"),
        F.avg("minutes").alias("mean_minutes"), F.avg(F.when(done, F.col("minutes"))).alias("participant_minutes"))


ACTIVITY_PARTICIPATION_SQL = """
SELECT activity, count(*) FILTER (minutes > 0), count(*) FILTER (minutes > 0) / count(*), avg(minutes), avg(minutes) FILTER (minutes > 0)
FROM (UNPIVOT time_use ON COLUMNS('^t[0-9]{6}$') INTO NAME activity VALUE minutes) GROUP BY 1
"""


class WorkStatusTree(NamedTuple):
    """``features`` has each one's use in the tree, ``predictions`` the held-out respondents' true and predicted status."""

    features: DataFrame
    predictions: DataFrame
    accuracy: float
    weighted_f1: float


def fit_work_status(spark: SparkSession, data_dir: str, categories: int = 4, depth: int = 6) -> WorkStatusTree:
    """A decision tree that tells ``telfs`` from the rest of a respondent's answers.

    Answers with at most ``categories`` distinct values are taken as categories, others as
    numbers. Respondents are saved as sparse lines ``label index:value ...`` and read back from these.
    """
    table = read_table(spark, data_dir, "time_use")
    names = [c for c in table.columns if c not in ("respondent_id", "telfs")]
    folder = work_dir(spark, "work-status")
    trained_on = F.pmod("respondent_id", F.lit(10)) < 7
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(table.withColumn("label", F.col("telfs").cast("double")))
    parts = {}
    for part, wanted in (("train", trained_on), ("test", ~trained_on)):
        vectors.where(wanted).select("label", "features").write.format("libsvm").save(f"{folder}/{part}")
        parts[part] = spark.read.format("libsvm").option("numFeatures", len(names)).load(f"{folder}/{part}")
    everyone = parts["train"].union(parts["test"])
    indexer = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=categories).fit(everyone)
    codes = StringIndexer(inputCol="label", outputCol="status").fit(everyone)
    tree = DecisionTreeClassifier(featuresCol="indexed", labelCol="status", maxDepth=depth, maxBins=max(32, categories), seed=42)
    names_back = IndexToString(inputCol="prediction", outputCol="predicted", labels=codes.labels)
    model = Pipeline(stages=[indexer, codes, tree, names_back]).fit(parts["train"])
    tested = model.transform(parts["test"])

    def score(metric: str) -> float:
        return MulticlassClassificationEvaluator(labelCol="status", metricName=metric).evaluate(tested)

    sizes = {int(i): len(values) for i, values in dict(indexer.categoryMaps).items()}
    importances = model.stages[2].featureImportances.toArray()
    features = spark.createDataFrame([(name, i + 1, sizes.get(i), float(importances[i])) for i, name in enumerate(names)],
                                     "feature string, position int, categories int, importance double")
    codes_back = tested.select(F.col("label").cast("int").alias("telfs"), F.col("predicted").cast("double").cast("int").alias("predicted"))
    return WorkStatusTree(features, codes_back, score("accuracy"), score("f1"))


def work_status_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which answers tell a person's work status: each one's share in the gain of a decision tree."""
    return fit_work_status(spark, data_dir).features

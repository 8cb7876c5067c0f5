"""Linear models given as formulas over numeric and text columns."""

from __future__ import annotations

from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.columns import utc_hour
from emberlake.plans.store import lines, orders


def order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``order_id, total, lines, hour, status`` of orders with lines and a known status."""
    sums = lines(spark, data_dir, "subtotal").groupBy("order_id").agg(
        F.sum("subtotal").alias("total"), F.count(F.lit(1)).cast("double").alias("lines"))
    return (orders(spark, data_dir, "order_date", "order_status").where("order_status is not null").join(sums, "order_id")
            .select("order_id", "total", "lines", utc_hour("order_date").cast("double").alias("hour"),
                    F.col("order_status").alias("status")))


def formula_vectors(rows: DataFrame, formula: str) -> DataFrame:
    """``rows`` with ``features`` and ``label`` as the formula says.

    A text column gives one 0/1 term per value but its alphabetically first.
    """
    return RFormula(formula=formula, stringIndexerOrderType="alphabetDesc").fit(rows).transform(rows)


def term_names(vectors: DataFrame) -> list[str]:
    """Names of the terms in ``features``, in the order of the vector."""
    groups = vectors.schema["features"].metadata["ml_attr"]["attrs"].values()
    return [a["name"] for a in sorted((a for g in groups for a in g), key=lambda a: a["idx"])]


def order_total_formula(spark: SparkSession, data_dir: str, formula: str = "total ~ lines + hour + status") -> DataFrame:
    """Coefficient of each term in an ordinary least-squares model of order totals."""
    vectors = formula_vectors(order_measures(spark, data_dir), formula)
    model = LinearRegression(solver="normal", regParam=0.0).fit(vectors)
    rows = [("(Intercept)", float(model.intercept)), *zip(term_names(vectors), model.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "term string, coefficient double")

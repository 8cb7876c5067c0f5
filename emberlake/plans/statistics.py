"""Descriptive statistics, hypothesis tests and sampling over store and trip data.

Sampling uses a seeded hash of the row's key instead of a random stream, so a draw is
the same for any partitioning and can be repeated exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.stat import KolmogorovSmirnovTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.columns import utc_hour
from emberlake.operators.stats import (chi2_sf, chi_square_independence, chi_square_uniform,
                                       kolmogorov_sf)
from emberlake.plans.bikes import trips
from emberlake.plans.store import lines, orders
from emberlake.sources.tables import read_table

LINE_MEASURES = ("order_item_quantity", "order_item_subtotal", "order_item_product_price")

# 2^64, the size of the 64-bit hash space used to turn a hash into a uniform number.
_HASH_SPAN = float(2 ** 64)


def order_line_stats(spark: SparkSession, data_dir: str,
                     measures: Sequence[str] = LINE_MEASURES) -> DataFrame:
    """Count, sum, mean, deviations, variances, min and max of each numeric line column.

    All columns are summarised in one aggregation pass; the result is then unpivoted.
    """
    items = read_table(spark, data_dir, "order_items")
    aggs = []
    for c in measures:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.sum(x).alias(f"{c}__sum"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev_samp"), F.stddev_pop(x).alias(f"{c}__stddev_pop"),
                 F.var_samp(x).alias(f"{c}__var_samp"), F.var_pop(x).alias(f"{c}__var_pop"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = items.agg(*aggs)
    stats = ["count", "sum", "mean", "stddev_samp", "stddev_pop", "var_samp", "var_pop", "min", "max"]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              *[F.col(f"{c}__{s}").alias(s) for s in stats]) for c in measures])
    return wide.select(F.inline(rows))


ORDER_LINE_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, sum({c})::DOUBLE AS sum, avg({c}) AS mean,
       stddev_samp({c}) AS stddev_samp, stddev_pop({c}) AS stddev_pop, var_samp({c}) AS var_samp,
       var_pop({c}) AS var_pop, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM order_items"""
    for c in LINE_MEASURES)


def quantity_subtotal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and sample covariance of quantity and subtotal over distinct lines."""
    ls = lines(spark, data_dir)
    q = F.col("quantity").cast("double")
    return ls.agg(F.count(F.lit(1)).alias("n"), F.corr(q, "subtotal").alias("pearson_r"),
                  F.covar_samp(q, "subtotal").alias("covariance"))


QUANTITY_SUBTOTAL_CORRELATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT count(*) AS n, corr(order_item_quantity::DOUBLE, order_item_subtotal) AS pearson_r,
       covar_samp(order_item_quantity::DOUBLE, order_item_subtotal) AS covariance FROM l
"""


def _test_row(spark: SparkSession, statistic: float, dof: int) -> DataFrame:
    return spark.createDataFrame([(statistic, dof, chi2_sf(statistic, dof))],
                                 "statistic double, degrees_of_freedom int, p_value double")


def state_status_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of customer state and order status."""
    o = orders(spark, data_dir).where(F.col("order_status").isNotNull())
    c = read_table(spark, data_dir, "customers").select(
        "customer_id", F.upper(F.trim("customer_state")).alias("state")).where(F.col("state").isNotNull())
    joined = o.join(c, o.order_customer_id == c.customer_id).select("state", "order_status")
    stat, dof = chi_square_independence(joined, "state", "order_status")
    return _test_row(spark, stat, dof)


def status_uniform_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goodness of fit of distinct orders per status against a uniform distribution."""
    counts = (orders(spark, data_dir).where(F.col("order_status").isNotNull())
              .groupBy("order_status").agg(F.count(F.lit(1)).alias("n")))
    stat, dof = chi_square_uniform(counts, "n")
    return _test_row(spark, stat, dof)


def status_feature_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of weekday, hour and customer state against order completion."""
    o = orders(spark, data_dir).where(F.col("order_status").isNotNull())
    c = read_table(spark, data_dir, "customers").select(
        "customer_id", F.upper(F.trim("customer_state")).alias("_state"))
    x = (o.join(c, o.order_customer_id == c.customer_id, "left")
         .select(F.col("order_status").isin("COMPLETE", "CLOSED").alias("label"),
                 F.dayofweek("order_day").cast("string").alias("weekday"),
                 utc_hour("order_date").cast("string").alias("hour"),
                 F.coalesce("_state", F.lit("<unknown>")).alias("state")))
    rows = []
    for feature in ("weekday", "hour", "state"):
        stat, dof = chi_square_independence(x, feature, "label")
        rows.append((feature, stat, dof, chi2_sf(stat, dof)))
    return spark.createDataFrame(rows, "feature string, statistic double, degrees_of_freedom int, p_value double")


def log_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """x = ln(duration) of distinct trips with a positive duration."""
    return trips(spark, data_dir).where(F.col("duration") > 0).select(F.ln("duration").alias("x"))


def duration_kernel_density(spark: SparkSession, data_dir: str, bandwidth: float = 0.5,
                            points: Sequence[float] = (4.0, 5.0, 6.0, 7.0, 8.0)) -> DataFrame:
    """Gaussian kernel density of log duration at ``points``, all in one aggregation."""
    x = log_durations(spark, data_dir)
    norm = 1.0 / (bandwidth * (2 * 3.141592653589793) ** 0.5)
    aggs = [F.avg(F.exp(-F.pow((F.lit(float(p)) - F.col("x")) / bandwidth, 2) / 2) * norm).alias(f"d{i}")
            for i, p in enumerate(points)]
    wide = x.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(p)).alias("point"), F.col(f"d{i}").alias("density"))
                     for i, p in enumerate(points)])
    return wide.select(F.inline(rows))


DURATION_KERNEL_DENSITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT {p}::DOUBLE AS point, avg(exp(-pow(({p} - ln(duration)) / 0.5, 2) / 2) / (0.5 * sqrt(2 * pi())))
       AS density FROM (SELECT DISTINCT trip_id, duration FROM bike_trips) WHERE duration > 0"""
    for p in (4.0, 5.0, 6.0, 7.0, 8.0))


def duration_ks_test(spark: SparkSession, data_dir: str, mean: float = 6.4,
                     stddev: float = 0.8) -> DataFrame:
    """One-sample Kolmogorov-Smirnov test of log duration against a normal distribution.

    Spark ML computes the statistic with a distributed sort of the sample; the p-value
    comes from the asymptotic Kolmogorov distribution.
    """
    x = log_durations(spark, data_dir)
    n = x.count()
    if n == 0:
        return spark.createDataFrame([(None, None, 0)], "statistic double, p_value double, n bigint")
    stat = float(KolmogorovSmirnovTest.test(x, "x", "norm", mean, stddev).first().statistic)
    return spark.createDataFrame([(stat, kolmogorov_sf(n ** 0.5 * stat), n)],
                                 "statistic double, p_value double, n bigint")


def _unit_hash(seed: int, *cols) -> F.Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of ``cols``."""
    return (F.xxhash64(F.lit(seed), *cols).cast("double") + F.lit(2.0 ** 63)) / F.lit(_HASH_SPAN)


DEFAULT_FRACTIONS = {"COMPLETE": 0.1, "CLOSED": 0.5, "SUSPECTED_FRAUD": 1.0}


def stratified_order_sample(spark: SparkSession, data_dir: str,
                            fractions: Mapping[str, float] = DEFAULT_FRACTIONS,
                            seed: int = 42) -> DataFrame:
    """Orders sampled with a fraction per status (others 0), by a seeded hash of the id."""
    o = orders(spark, data_dir)
    frac = F.create_map(*[x for s, f in fractions.items() for x in (F.lit(s), F.lit(float(f)))])
    share = F.coalesce(F.element_at(frac, F.col("order_status")), F.lit(0.0))
    return (o.where(F.col("order_status").isNotNull() & (_unit_hash(seed, F.col("order_id")) < share))
            .select("order_id", "order_status"))


def orders_random_split(spark: SparkSession, data_dir: str,
                        weights: Sequence[float] = (0.7, 0.3), seed: int = 42,
                        names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Each distinct order assigned to one split by a seeded hash of its id."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    u = _unit_hash(seed, F.col("order_id"))
    split = F.lit(names[-1])
    for b, name in reversed(list(zip(bounds[:-1], names[:-1]))):
        split = F.when(u < F.lit(b), F.lit(name)).otherwise(split)
    o = read_table(spark, data_dir, "shop_orders").select("order_id").distinct()
    return o.select("order_id", split.alias("split"))

"""What customers view and buy: product features, and views beside purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators.frames import spread
from emberlake.plans.logs import ACCESS_LOG_INGEST_SQL, logged_in_requests, requests
from emberlake.plans.store import ORDERS_CTE, lines, order_partitions, orders
from emberlake.sources.tables import read_table

FEATURES = ("price", "units_sold", "page_views", "description_length")


def viewed_product() -> Column:
    """Id of the product whose page a request opens, else null."""
    return F.regexp_extract("endpoint", r"^/product/(-?[0-9]+)$", 1).try_cast("bigint")


def fill_gaps(df: DataFrame, columns: tuple[str, ...], least_known: int) -> DataFrame:
    """Rows with at least ``least_known`` of the numeric ``columns``; gaps get the column's mean.

    Means are taken over the rows that have all columns. Without such rows gaps stay null.
    """
    known = df.na.drop(thresh=least_known, subset=list(columns))
    means = known.na.drop(subset=list(columns)).agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    means = {c: m for c, m in means.items() if m is not None}
    return known.na.fill(means) if means else known


def product_feature_table(spark: SparkSession, data_dir: str, least_known: int = 3) -> DataFrame:
    """Price, units sold, page views and description length of each product, without gaps.

    Lines and views are summed per product before the join, so a best-seller is one row in it.
    """
    sold = lines(spark, data_dir, "product_id", "quantity").groupBy("product_id").agg(F.sum("quantity").cast("double").alias("units_sold"))
    views = (requests(spark, data_dir).select(viewed_product().alias("product_id")).where("product_id is not null")
             .groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("page_views")))
    products = read_table(spark, data_dir, "products").select(
        "product_id", F.when(~F.isnan("product_price"), F.col("product_price")).alias("price"),
        F.char_length("product_description").cast("double").alias("description_length"))
    joined = reduce(lambda x, y: x.join(y, "product_id", "left"), (products, sold, views))
    return fill_gaps(joined.select("product_id", *FEATURES), FEATURES, least_known)


PRODUCT_FEATURE_TABLE_SQL = f"""
WITH {ORDERS_CTE}, parsed AS ({ACCESS_LOG_INGEST_SQL}),
s AS (SELECT product_id, sum(quantity) AS n FROM l GROUP BY 1),
v AS (SELECT CAST(substr(endpoint, 10) AS BIGINT) AS product_id, count(*) AS n FROM parsed
      WHERE regexp_full_match(endpoint, '/product/-?[0-9]+') GROUP BY 1),
f AS (SELECT p.product_id, CASE WHEN NOT isnan(product_price) THEN product_price END AS a, CAST(s.n AS DOUBLE) AS b,
             CAST(v.n AS DOUBLE) AS c, CAST(length(product_description) AS DOUBLE) AS d
      FROM products p LEFT JOIN s ON s.product_id = p.product_id LEFT JOIN v ON v.product_id = p.product_id),
m AS (SELECT avg(a) AS a, avg(b) AS b, avg(c) AS c, avg(d) AS d FROM f WHERE a + b + c + d IS NOT NULL)
SELECT product_id, coalesce(f.a, m.a), coalesce(f.b, m.b), coalesce(f.c, m.c), coalesce(f.d, m.d) FROM f, m
WHERE (f.a IS NOT NULL)::INT + (f.b IS NOT NULL)::INT + (f.c IS NOT NULL)::INT + (f.d IS NOT NULL)::INT >= 3
"""


def viewed_and_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the products whose pages they opened and those they bought, repeats kept."""
    viewed = (logged_in_requests(spark, data_dir).select(F.col("user_id").alias("customer_id"), viewed_product().alias("viewed"))
              .where("customer_id is not null and viewed is not null"))
    bought = (lines(spark, data_dir, "product_id").join(orders(spark, data_dir, "order_customer_id"), "order_id")
              .select(F.col("order_customer_id").alias("customer_id"), F.col("product_id").alias("bought")))
    both = viewed.unionByName(bought, allowMissingColumns=True)
    parts = order_partitions(spark, data_dir)
    both = spread(both, parts, "customer_id") if parts else both
    return both.groupBy("customer_id").agg(F.sort_array(F.collect_list("viewed")).alias("viewed"),
                                           F.sort_array(F.collect_list("bought")).alias("bought"))


VIEWED_AND_BOUGHT_PRODUCTS_SQL = f"""
WITH {ORDERS_CTE}, parsed AS ({ACCESS_LOG_INGEST_SQL}),
e AS (SELECT CAST(user_id AS BIGINT) AS c, CAST(substr(endpoint, 10) AS BIGINT) AS v, NULL AS b FROM parsed
      WHERE regexp_full_match(endpoint, '/product/-?[0-9]+') AND regexp_full_match(user_id, '-?[0-9]+')
      UNION ALL
      SELECT o.order_customer_id, NULL, l.product_id FROM l JOIN o ON o.order_id = l.order_id)
SELECT c, coalesce(list(v ORDER BY v) FILTER (v IS NOT NULL), []), coalesce(list(b ORDER BY b) FILTER (b IS NOT NULL), [])
FROM e GROUP BY 1
"""

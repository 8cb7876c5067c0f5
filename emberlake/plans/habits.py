"""How customers come back, drop out on the way to an order, and combine products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.functions.columns import utc_date, utc_month_start
from emberlake.operators.frames import dedupe_clustered, spread
from emberlake.plans.logs import ACCESS_LOG_INGEST_SQL, logged_in_requests
from emberlake.plans.store import order_partitions
from emberlake.sources.tables import read_table


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each later month.

    A customer's months are collected as a set before the shuffle, so a customer with a large
    share of the orders costs no more than one row per month and task.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    months = (orders.groupBy("order_customer_id").agg(F.collect_set(utc_month_start("order_date")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    since = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int")
    counts = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    cohort = Window.partitionBy("cohort_month")
    return counts.withColumn("cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(cohort))


MONTHLY_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT order_customer_id AS c, CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS month
           FROM shop_orders),
f AS (SELECT c, month, min(month) OVER (PARTITION BY c) AS cohort FROM m),
s AS (SELECT cohort, count(DISTINCT c) AS size FROM f GROUP BY 1)
SELECT f.cohort, date_diff('month', f.cohort, f.month), count(*), s.size
FROM f JOIN s ON s.cohort = f.cohort GROUP BY ALL
"""


def lapsed_customers(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01", days: int = 60) -> DataFrame:
    """Customers whose last order lies more than ``days`` days before ``as_of``."""
    today = F.lit(as_of).cast("date")
    day = utc_date("order_date")
    spans = (read_table(spark, data_dir, "shop_orders").groupBy(F.col("order_customer_id").alias("customer_id"))
             .agg(F.min(day).alias("first"), F.max(day).alias("last_order_date")))
    return (spans.withColumn("days_since_order", F.datediff(today, "last_order_date"))
            .where(F.col("days_since_order") > days)
            .select("customer_id", "last_order_date", "days_since_order",
                    F.floor(F.datediff(today, "first") / 365).cast("int").alias("customer_years")))


LAPSED_CUSTOMERS_SQL = """
WITH d AS (SELECT order_customer_id, CAST(timezone('UTC', order_date) AS DATE) AS day FROM shop_orders)
SELECT order_customer_id, max(day), DATE '2025-01-01' - max(day), (DATE '2025-01-01' - min(day)) // 365
FROM d GROUP BY 1 HAVING DATE '2025-01-01' - max(day) > 60
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, and their lift over independent buying.

    Only order and product ids are read; repeated lines and quantities fall away before the join,
    whose output is combined per pair on the spot.
    """
    parts = order_partitions(spark, data_dir)
    baskets = dedupe_clustered(read_table(spark, data_dir, "order_items").select(
        F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id")), "order_id", parts)
    others = baskets.withColumnRenamed("product_id", "other_product_id")
    pairs = baskets.join(others, "order_id").where("product_id < other_product_id")
    pairs = ((spread(pairs, parts, "product_id", "other_product_id") if parts else pairs)
             .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders_together")))
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    total = baskets.agg(F.count_distinct("order_id").alias("all_orders"))
    return (pairs.join(single, "product_id").join(single.toDF("other_product_id", "other_product_orders"), "other_product_id")
            .join(F.broadcast(total))
            .select("product_id", "other_product_id", "orders_together", "product_orders", "other_product_orders",
                    (F.col("orders_together").cast("double") * F.col("all_orders")
                     / (F.col("product_orders").cast("double") * F.col("other_product_orders"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items),
s AS (SELECT p, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.p AS p, y.p AS q, count(*) AS n FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2)
SELECT t.p, t.q, t.n, s.n, r.n, CAST(t.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM b) / (CAST(s.n AS DOUBLE) * r.n)
FROM t JOIN s ON s.p = t.p JOIN s r ON r.p = t.q
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of their first product view, and how many reached cart and checkout.

    Each step looks for a customer's first request after the one that completed the step before.
    These are minima per customer, combined before the shuffle; no customer's requests are sorted.
    """
    path = F.substring_index("endpoint", "?", 1)
    step = F.when(path.startswith("/product/"), "view").when(path == "/cart", "cart").when(path == "/checkout", "checkout")
    steps = (logged_in_requests(spark, data_dir)
             .select("user_id", F.struct("request_time", "file_name", "line_no").alias("at"), step.alias("step"))
             .where("step is not null").checkpoint())
    viewed = steps.where("step = 'view'").groupBy("user_id").agg(F.min("at").alias("viewed"))
    carted = (steps.where("step = 'cart'").join(viewed, "user_id").where("at > viewed")
              .groupBy("user_id").agg(F.min("at").alias("carted")))
    checked = (steps.where("step = 'checkout'").join(carted, "user_id").where("at > carted")
               .groupBy("user_id").agg(F.min("at").alias("checked")))
    return (viewed.join(carted, "user_id", "left").join(checked, "user_id", "left")
            .groupBy(utc_month_start("viewed.request_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("cart_customers"),
                 F.count("checked").alias("checkout_customers")))


CONVERSION_FUNNEL_SQL = f"""
WITH parsed AS ({ACCESS_LOG_INGEST_SQL}),
r AS (SELECT CAST(user_id AS BIGINT) AS u, (request_time, file_name, line_no) AS pos, request_time,
             split_part(endpoint, '?', 1) AS path
      FROM parsed WHERE regexp_full_match(CAST(user_id AS VARCHAR), '-?[0-9]+')),
v AS (SELECT u, min(pos) AS pos, min(request_time) AS t FROM r WHERE starts_with(path, '/product/') GROUP BY 1),
c AS (SELECT r.u, min(r.pos) AS pos FROM r JOIN v ON v.u = r.u AND r.pos > v.pos WHERE path = '/cart' GROUP BY 1),
k AS (SELECT DISTINCT r.u FROM r JOIN c ON c.u = r.u AND r.pos > c.pos WHERE path = '/checkout')
SELECT CAST(date_trunc('month', timezone('UTC', v.t)) AS DATE), count(*), count(c.u), count(k.u)
FROM v LEFT JOIN c ON c.u = v.u LEFT JOIN k ON k.u = v.u GROUP BY 1
"""

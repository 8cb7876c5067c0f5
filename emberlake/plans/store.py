"""Cleaned views of the store tables that most retail jobs start from.

Orders: one row per order id (the feed re-sends exact copies), status trimmed and
upper-cased, and the order's UTC day. Lines: one row per line id, the amount rounded to
the cent as an exact decimal. Both come out hash-partitioned by order id, so joining
them shuffles neither side again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.columns import cents, norm_status, utc_date
from emberlake.operators.frames import dedupe_clustered, partitions_for
from emberlake.sources.tables import read_table


def order_partitions(spark: SparkSession, data_dir: str) -> int | None:
    """Partitions for rows that are dealt by order id; one number for orders and lines, so that they join as they are."""
    return partitions_for(read_table(spark, data_dir, "order_items"))


def orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """order_id, order_date, order_day, order_customer_id, order_status (normalised).

    With ``columns``, only the id and these are read and shuffled.
    """
    typed = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "order_date", utc_date("order_date").alias("order_day"),
        "order_customer_id", norm_status("order_status").alias("order_status"))
    return dedupe_clustered(typed.select("order_id", *columns) if columns else typed, "order_id", order_partitions(spark, data_dir))


def lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """order_item_id, order_id, product_id, quantity, subtotal, price, amount.

    With ``columns``, only the two ids and these are read and shuffled.
    """
    typed = read_table(spark, data_dir, "order_items").select(
        "order_item_id",
        F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_product_id").alias("product_id"),
        F.col("order_item_quantity").alias("quantity"),
        F.col("order_item_subtotal").alias("subtotal"),
        F.col("order_item_product_price").alias("price"),
        cents("order_item_subtotal").alias("amount"))
    return dedupe_clustered(typed.select("order_item_id", "order_id", *columns) if columns else typed, "order_id", order_partitions(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with lines: order_id, total (sum of line amounts), line_count.

    Lines are summed per order before they meet the orders table, so the join carries
    one row per order instead of one per line.
    """
    return (lines(spark, data_dir, "amount").groupBy("order_id")
            .agg(F.sum("amount").cast("decimal(20,2)").alias("total"),
                 F.count(F.lit(1)).alias("line_count")))


def orders_with_totals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Orders that have lines, with their total and line count (inner join)."""
    return orders(spark, data_dir, *columns).join(order_totals(spark, data_dir), "order_id")


# DuckDB views with the same cleaning, used by the reference SQL of the retail jobs.
ORDERS_CTE = """
o AS (SELECT DISTINCT order_id, order_date,
             CAST(timezone('UTC', order_date) AS DATE) AS order_day,
             order_customer_id, upper(trim(order_status)) AS order_status
      FROM shop_orders),
l AS (SELECT DISTINCT order_item_id, order_item_order_id AS order_id,
             order_item_product_id AS product_id, order_item_quantity AS quantity,
             order_item_subtotal AS subtotal,
             CAST(round(order_item_subtotal, 2) AS DECIMAL(20,2)) AS amount
      FROM order_items)
"""

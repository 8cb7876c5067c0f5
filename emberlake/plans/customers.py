"""Customer and product record jobs: cleaning, imputation, JSON export, user functions,
nested order forms and the order-to-customer purchase graph."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.udfs import register_slug, weighted_median
from emberlake.operators.frames import broadcast_if_small, running_sums_descending, top_k
from emberlake.plans.store import lines, orders, order_totals
from emberlake.session import publish, saved, work_dir
from emberlake.sources.tables import read_table

MASK = "XXXXXXXXX"
CUSTOMER_TEXT = ("customer_fname", "customer_lname", "customer_email", "customer_password",
                 "customer_street", "customer_city", "customer_state", "customer_zipcode")


def _clean_text(c: str):
    t = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when(t == "", None).otherwise(t)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, null-for-blank customer fields; title-case city, upper-case state,
    five-digit zero-padded postal code, masked email and password made null.

    View: ``customer_field_gaps``, how many records lack each field."""
    c = read_table(spark, data_dir, "customers")
    publish(null_or_blank_counts(c), "customer_field_gaps")
    t = {name: _clean_text(name) for name in CUSTOMER_TEXT}
    zip_ok = t["customer_zipcode"].rlike(r"^[0-9]{1,5}$")
    return c.select(
        "customer_id", t["customer_fname"].alias("customer_fname"), t["customer_lname"].alias("customer_lname"),
        F.when(t["customer_email"] != MASK, t["customer_email"]).alias("customer_email"),
        F.when(t["customer_password"] != MASK, t["customer_password"]).alias("customer_password"),
        t["customer_street"].alias("customer_street"),
        F.initcap(t["customer_city"]).alias("customer_city"),
        F.upper(t["customer_state"]).alias("customer_state"),
        F.when(zip_ok, F.lpad(t["customer_zipcode"], 5, "0")).alias("customer_zipcode"))


def null_or_blank_counts(df: DataFrame) -> DataFrame:
    """Per column, the number of rows whose value is null or blank text (one pass)."""
    aggs = []
    for f in df.schema.fields:
        cond = F.col(f.name).isNull()
        if f.dataType.simpleString() == "string":
            cond = cond | F.col(f.name).rlike(r"^\s*$")
        aggs.append(F.count_if(cond).alias(f.name))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("null_or_blank"))
                     for f in df.schema.fields])
    return wide.select(F.inline(rows))


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing prices filled with the category mean, else the overall mean."""
    p = read_table(spark, data_dir, "products")
    means = p.groupBy("product_category_id").agg(F.avg("product_price").alias("_cat_mean"))
    overall = p.agg(F.avg("product_price")).first()[0]
    return (p.join(broadcast_if_small(means), "product_category_id", "left")
            .select("product_id",
                    F.coalesce("product_price", "_cat_mean", F.lit(overall).cast("double")).alias("product_price"),
                    F.col("product_price").isNull().alias("imputed")))


IMPUTE_MISSING_PRICES_SQL = """
SELECT product_id, coalesce(product_price, avg(product_price) OVER (PARTITION BY product_category_id),
                            avg(product_price) OVER ()) AS product_price, product_price IS NULL AS imputed
FROM products
"""


def customer_records(spark: SparkSession, data_dir: str, drop=("customer_password",)) -> DataFrame:
    """customer_state and the row as compact JSON without ``drop`` columns or null keys."""
    c = read_table(spark, data_dir, "customers")
    keep = [x for x in c.columns if x not in drop]
    return c.select("customer_state", F.to_json(F.struct(*keep)).alias("record"))


def customers_json_by_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each customer as one JSON line, written gzip-compressed to one folder per state."""
    records = customer_records(spark, data_dir)
    path = out_dir or work_dir(spark, "customers-by-state")
    records.write.partitionBy("customer_state").option("compression", "gzip").mode("errorifexists").text(path)
    return records


def product_name_slugs(spark: SparkSession, data_dir: str, function_name: str = "product_slug") -> DataFrame:
    """Product slugs computed by the registered SQL function."""
    register_slug(spark, function_name)
    view = f"products_{uuid.uuid4().hex[:8]}"
    read_table(spark, data_dir, "products").createOrReplaceTempView(view)
    return spark.sql(f"SELECT product_id, {function_name}(product_name) AS slug FROM {view}")


def customer_median_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders with lines and the median order total (a user aggregate).

    Totals are first counted per (customer, total), so the aggregate of a customer with
    very many orders sees one row per distinct total.
    """
    per_order = orders(spark, data_dir).join(order_totals(spark, data_dir), "order_id")
    counted = (per_order.groupBy(F.col("order_customer_id").alias("customer_id"), "total")
               .agg(F.count(F.lit(1)).alias("n")))
    sizes = counted.groupBy("customer_id").agg(F.sum("n").alias("orders"))
    medians = counted.groupBy("customer_id").agg(weighted_median("total", "n").alias("median_total"))
    return sizes.join(medians, "customer_id")


CUSTOMER_MEDIAN_ORDER_TOTAL_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_customer_id FROM shop_orders),
l AS (SELECT DISTINCT order_item_id, order_item_order_id AS order_id,
             CAST(round(order_item_subtotal, 2) AS DECIMAL(20,2)) AS amount FROM order_items),
t AS (SELECT o.order_customer_id AS customer_id, o.order_id, sum(l.amount) AS total
      FROM o JOIN l ON l.order_id = o.order_id GROUP BY 1, 2)
SELECT customer_id, count(*) AS orders, CAST(quantile_cont(CAST(total AS DOUBLE), 0.5) AS DECIMAL(20,3)) AS median_total
FROM t GROUP BY 1
"""


def nest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with lines: key (order_id, order_status) and its lines sorted by line id."""
    ls = lines(spark, data_dir)
    o = orders(spark, data_dir).select("order_id", "order_status")
    per_order = ls.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(
        "order_item_id", "product_id", "quantity", "amount"))).alias("_items"))
    return per_order.join(o, "order_id").select(
        F.struct("order_id", "order_status").alias("key"),
        F.transform("_items", lambda s: F.struct(s["product_id"].alias("product_id"),
                                                 s["quantity"].alias("quantity"),
                                                 s["amount"].alias("amount"))).alias("items"))


def flatten_orders(nested: DataFrame) -> DataFrame:
    return nested.select("key.order_id", "key.order_status", F.inline("items"))


def order_lines_nested(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders nested with their lines, stored as Parquet, read back and flattened."""
    path = out_dir or work_dir(spark, "orders-nested")
    nest_orders(spark, data_dir).write.mode("errorifexists").parquet(path)
    return flatten_orders(spark.read.parquet(path))


ORDER_LINES_NESTED_SQL = """
WITH o AS (SELECT DISTINCT order_id, upper(trim(order_status)) AS order_status FROM shop_orders),
l AS (SELECT DISTINCT order_item_id, order_item_order_id AS order_id, order_item_product_id AS product_id,
             order_item_quantity AS quantity, CAST(round(order_item_subtotal, 2) AS DECIMAL(20,2)) AS amount
      FROM order_items)
SELECT o.order_id, o.order_status, l.product_id, l.quantity, l.amount FROM l JOIN o ON l.order_id = o.order_id
"""


def purchase_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, customer_id, weight = line count) over known customers and orders."""
    per_order = lines(spark, data_dir).groupBy("order_id").agg(F.count(F.lit(1)).alias("weight"))
    o = orders(spark, data_dir).select("order_id", F.col("order_customer_id").alias("customer_id"))
    known = read_table(spark, data_dir, "customers").select("customer_id")
    return o.join(per_order, "order_id").join(known, "customer_id", "left_semi").select(
        "order_id", "customer_id", "weight")


def purchase_degrees(edges: DataFrame) -> DataFrame:
    """``kind, id, in_degree, out_degree`` of every order and customer, highest degrees first.

    Orders and customers number their ids apart, so ``kind`` belongs to the key.
    """
    ends = (edges.select(F.lit("order").alias("kind"), F.col("order_id").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o"))
            .union(edges.select(F.lit("customer"), "customer_id", F.lit(1), F.lit(0))))
    return (ends.groupBy("kind", "id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
            .orderBy(F.col("in_degree").desc(), F.col("out_degree").desc(), "kind", "id"))


def purchase_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-to-customer edges weighted by line count, ranked by weight (ties share rank).

    Rank is one plus the number of heavier edges: edges are counted per distinct weight,
    those counts are summed from the top down, and every edge takes its rank by a join
    on its weight, so no window spans all edges. Views: ``purchase_graph_counts``,
    ``heaviest_order`` (by summed weight, of equal ones the first id) and
    ``purchase_graph_degrees`` (every order and customer, busiest first).
    """
    edges = saved(purchase_edges(spark, data_dir), "purchase-edges")
    degrees = publish(purchase_degrees(edges), "purchase_graph_degrees")
    publish(degrees.agg(F.count(F.lit(1)).alias("vertices"), F.sum("out_degree").alias("edges")), "purchase_graph_counts")
    publish(top_k(edges.groupBy("order_id").agg(F.sum("weight").alias("weight")), 1, [F.col("weight").desc(), F.col("order_id")]),
            "heaviest_order")
    per_weight = edges.groupBy("weight").agg(F.count(F.lit(1)).cast("double").alias("n"))
    cum = running_sums_descending(per_weight, "weight", ["n"])
    ranks = cum.select("weight", (F.col("cum_n") - F.col("n") + 1).cast("int").alias("rank_by_weight"))
    return edges.join(broadcast_if_small(ranks), "weight").select(
        "order_id", "customer_id", "weight", "rank_by_weight")


PURCHASE_GRAPH_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_customer_id FROM shop_orders),
l AS (SELECT DISTINCT order_item_id, order_item_order_id AS order_id FROM order_items),
e AS (SELECT o.order_id, o.order_customer_id AS customer_id, count(*) AS weight
      FROM o JOIN l ON l.order_id = o.order_id JOIN customers c ON c.customer_id = o.order_customer_id
      GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (ORDER BY weight DESC) AS INT) AS rank_by_weight FROM e
"""

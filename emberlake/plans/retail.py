"""Retail analytics over the store's orders, lines, products and customers.

Money is summed as exact decimals of cents, so totals do not depend on summation order.
Each job pre-aggregates lines per order or per product before joining wherever the
result allows it: the join then moves one row per order or product, and the hot
best-selling product is combined map-side instead of in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.functions.columns import MONEY, utc_month_start, utc_year
from emberlake.operators.frames import ROWS_PER_TASK, broadcast_if_small, partitions_for, top_k
from emberlake.plans.store import ORDERS_CTE, lines, order_totals, orders, orders_with_totals
from emberlake.sources.tables import read_table

KNOWN_STATUSES = ("COMPLETE", "CLOSED", "PENDING", "PENDING_PAYMENT", "PROCESSING", "ON_HOLD",
                  "SUSPECTED_FRAUD", "CANCELED", "PAYMENT_REVIEW")


def daily_status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per order day and status, newest day first.

    Lines are totalled per order first; the orders join and the final grouping then
    work on one row per order, and counting orders needs no distinct aggregation.
    """
    per_order = orders_with_totals(spark, data_dir, "order_day", "order_status")
    return (per_order.groupBy(F.col("order_day").alias("order_date"), "order_status")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total").cast(MONEY).alias("total_amount"))
            .orderBy(F.col("order_date").desc(), F.col("order_status").asc(),
                     F.col("total_amount").desc(), F.col("total_orders").asc()))


DAILY_STATUS_REVENUE_SQL = f"""
WITH {ORDERS_CTE}
SELECT o.order_day AS order_date, o.order_status,
       count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(l.amount) AS DECIMAL(20,2)) AS total_amount
FROM l JOIN o ON l.order_id = o.order_id
GROUP BY 1, 2
"""


def order_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day and order: order_date, order_id, revenue."""
    return orders_with_totals(spark, data_dir, "order_day").select(
        F.col("order_day").alias("order_date"), "order_id", F.col("total").alias("revenue"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean order revenue per day, from the per-day-and-order revenue."""
    return revenue_per_day(order_day_revenue(spark, data_dir))


def revenue_per_day(per_order: DataFrame) -> DataFrame:
    return (per_order.groupBy("order_date")
            .agg(F.sum("revenue").cast(MONEY).alias("total_revenue"),
                 F.count(F.lit(1)).alias("order_count"))
            .withColumn("avg_order_revenue",
                        (F.col("total_revenue") / F.col("order_count")).cast("double"))
            .orderBy("order_date"))


DAILY_REVENUE_SQL = f"""
WITH {ORDERS_CTE},
per_order AS (SELECT o.order_day, o.order_id, sum(l.amount) AS revenue
              FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2)
SELECT order_day AS order_date, CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue,
       count(*) AS order_count, CAST(sum(revenue) / count(*) AS DOUBLE) AS avg_order_revenue
FROM per_order GROUP BY 1
"""


def daily_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per day that have at least one line (a semi join: lines never multiply)."""
    line_orders = read_table(spark, data_dir, "order_items").select(F.col("order_item_order_id").alias("order_id"))
    return (orders(spark, data_dir, "order_day").join(line_orders, "order_id", "left_semi")
            .groupBy(F.col("order_day").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy("order_date"))


DAILY_ORDER_COUNT_SQL = f"""
WITH {ORDERS_CTE}
SELECT order_day AS order_date, count(DISTINCT order_id) AS order_count
FROM o WHERE order_id IN (SELECT order_item_order_id FROM order_items)
GROUP BY 1
"""


def daily_product_revenue(spark: SparkSession, data_dir: str,
                          statuses: Sequence[str] = ("COMPLETE", "CLOSED")) -> DataFrame:
    """Revenue per day and product over orders in ``statuses``, with the product name."""
    kept = orders(spark, data_dir, "order_day", "order_status").where(F.col("order_status").isin(list(statuses)))
    per_day_product = (lines(spark, data_dir, "product_id", "amount").join(kept, "order_id")
                       .groupBy(F.col("order_day").alias("order_date"), "product_id")
                       .agg(F.sum("amount").cast(MONEY).alias("revenue")))
    products = read_table(spark, data_dir, "products").select("product_id", "product_name")
    return (per_day_product.join(products, "product_id")
            .select("order_date", "product_id", "product_name", "revenue")
            .orderBy(F.col("order_date"), F.col("revenue").desc(), F.col("product_id")))


DAILY_PRODUCT_REVENUE_SQL = f"""
WITH {ORDERS_CTE}
SELECT o.order_day AS order_date, l.product_id, p.product_name,
       CAST(sum(l.amount) AS DECIMAL(20,2)) AS revenue
FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON p.product_id = l.product_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED')
GROUP BY 1, 2, 3
"""


def customer_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day and customer id, whatever the order status."""
    return (orders_with_totals(spark, data_dir)
            .groupBy(F.col("order_day").alias("order_date"),
                     F.col("order_customer_id").alias("customer_id"))
            .agg(F.sum("total").cast(MONEY).alias("revenue"))
            .orderBy(F.col("order_date"), F.col("revenue").desc()))


CUSTOMER_DAILY_REVENUE_SQL = f"""
WITH {ORDERS_CTE}
SELECT o.order_day AS order_date, o.order_customer_id AS customer_id,
       CAST(sum(l.amount) AS DECIMAL(20,2)) AS revenue
FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2
"""


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per customer id over all orders with lines."""
    return (orders_with_totals(spark, data_dir)
            .groupBy(F.col("order_customer_id").alias("customer_id"))
            .agg(F.sum("total").cast(MONEY).alias("revenue")))


def top_revenue_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer with the highest revenue (lower id on ties), with names when known."""
    best = top_k(customer_revenue(spark, data_dir), 1,
                 [F.col("revenue").desc(), F.col("customer_id").asc()])
    customers = read_table(spark, data_dir, "customers").select(
        "customer_id", "customer_fname", "customer_lname")
    return (F.broadcast(best).join(customers, "customer_id", "left")
            .select("customer_id", "customer_fname", "customer_lname", "revenue"))


TOP_REVENUE_CUSTOMER_SQL = f"""
WITH {ORDERS_CTE},
r AS (SELECT o.order_customer_id AS customer_id, CAST(sum(l.amount) AS DECIMAL(20,2)) AS revenue
      FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1
      ORDER BY revenue DESC, customer_id LIMIT 1)
SELECT r.customer_id, c.customer_fname, c.customer_lname, r.revenue
FROM r LEFT JOIN customers c ON c.customer_id = r.customer_id
"""


def order_revenue(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    """Per order id in the lines: line count and min, max, total and mean line amount."""
    ls = lines(spark, data_dir)
    if order_id is not None:
        ls = ls.where(F.col("order_id") == F.lit(order_id))
    return (ls.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
                 F.sum("amount").cast(MONEY).alias("total_amount"))
            .withColumn("avg_amount", (F.col("total_amount") / F.col("line_count")).cast("double")))


ORDER_REVENUE_SQL = f"""
WITH {ORDERS_CTE}
SELECT order_id, count(*) AS line_count, min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(sum(amount) / count(*) AS DOUBLE) AS avg_amount
FROM l GROUP BY 1
"""


def category_price_stats_of(products: DataFrame, cap: float = 100.0) -> DataFrame:
    """Max, min, mean price and count per category over products priced below ``cap``."""
    return (products.where(F.col("product_price") < F.lit(cap))
            .groupBy("product_category_id")
            .agg(F.max("product_price").alias("max_price"),
                 F.min("product_price").alias("min_price"),
                 F.avg("product_price").alias("avg_price"),
                 F.count(F.lit(1)).alias("product_count"))
            .orderBy("product_category_id"))


def category_price_stats(spark: SparkSession, data_dir: str, cap: float = 100.0) -> DataFrame:
    return category_price_stats_of(read_table(spark, data_dir, "products"), cap)


CATEGORY_PRICE_STATS_SQL = """
SELECT product_category_id, max(product_price) AS max_price, min(product_price) AS min_price,
       avg(product_price) AS avg_price, count(*) AS product_count
FROM products WHERE product_price < 100 GROUP BY 1
"""


def customer_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products bought per known customer (every status counts)."""
    customers = read_table(spark, data_dir, "customers").select("customer_id")
    raw_orders = (read_table(spark, data_dir, "shop_orders")
                  .select("order_id", F.col("order_customer_id").alias("customer_id")))
    raw_lines = (read_table(spark, data_dir, "order_items")
                 .select(F.col("order_item_order_id").alias("order_id"),
                         F.col("order_item_product_id").alias("product_id")))
    # Distinct (order, product) and (order, customer) pairs first: repeated rows and
    # several lines of one product then cost nothing in the joins.
    pairs = raw_lines.distinct().join(raw_orders.distinct(), "order_id")
    return (pairs.join(customers, "customer_id", "left_semi")
            .select("customer_id", "product_id").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("distinct_products")))


def top_customers_by_variety(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most distinct products; lower id wins ties."""
    best = top_k(customer_variety(spark, data_dir), k,
                 [F.col("distinct_products").desc(), F.col("customer_id").asc()])
    customers = read_table(spark, data_dir, "customers").select(
        "customer_id", "customer_fname", "customer_lname")
    return (F.broadcast(best).join(customers, "customer_id")
            .select("customer_id", "customer_fname", "customer_lname", "distinct_products")
            .orderBy(F.col("distinct_products").desc(), "customer_id"))


TOP_CUSTOMERS_BY_VARIETY_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname,
       count(DISTINCT i.order_item_product_id) AS distinct_products
FROM customers c JOIN shop_orders o ON o.order_customer_id = c.customer_id
JOIN order_items i ON i.order_item_order_id = o.order_id
GROUP BY 1, 2, 3 ORDER BY distinct_products DESC, customer_id LIMIT 10
"""


def products_of_top_customers(spark: SparkSession, data_dir: str, k: int = 10,
                              cap: float = 100.0) -> DataFrame:
    """Distinct products under ``cap`` bought by the top ``k`` customers by variety."""
    best = top_k(customer_variety(spark, data_dir), k,
                 [F.col("distinct_products").desc(), F.col("customer_id").asc()]).select("customer_id")
    their_orders = (read_table(spark, data_dir, "shop_orders")
                    .select("order_id", F.col("order_customer_id").alias("customer_id"))
                    .join(F.broadcast(best), "customer_id", "left_semi"))
    bought = (read_table(spark, data_dir, "order_items")
              .select(F.col("order_item_order_id").alias("order_id"),
                      F.col("order_item_product_id").alias("product_id"))
              .join(their_orders, "order_id", "left_semi").select("product_id").distinct())
    products = read_table(spark, data_dir, "products").where(F.col("product_price") < F.lit(cap))
    return products.join(bought, "product_id", "left_semi")


PRODUCTS_OF_TOP_CUSTOMERS_SQL = f"""
WITH top AS ({TOP_CUSTOMERS_BY_VARIETY_SQL})
SELECT DISTINCT p.* FROM products p
WHERE p.product_price < 100 AND p.product_id IN (
  SELECT i.order_item_product_id FROM order_items i JOIN shop_orders o
  ON i.order_item_order_id = o.order_id WHERE o.order_customer_id IN (SELECT customer_id FROM top))
"""


def priced_products_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_name", "product_price", F.col("product_category_id").alias("category_id"))
    categories = read_table(spark, data_dir, "categories").select(
        "category_id", F.col("category_department_id").alias("department_id"))
    departments = read_table(spark, data_dir, "departments")
    return products.join(categories, "category_id").join(departments, "department_id")


def department_price_rank(spark: SparkSession, data_dir: str,
                          max_price: float | None = None) -> DataFrame:
    """Rank and dense rank of each product by price within its department.

    The ranking window runs over one row per distinct (department, price) with its
    product count, not over the products: a department's window is bounded by its
    number of distinct prices, and each product takes its rank from a join.
    """
    p = priced_products_by_department(spark, data_dir)
    prices = p.groupBy("department_id", "product_price").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("department_id").orderBy(F.col("product_price").desc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ranks = (prices
             .withColumn("price_rank", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int"))
             .withColumn("price_dense_rank", F.row_number().over(w).cast("int"))
             .select(F.col("department_id").alias("_dept"), F.col("product_price").alias("_price"),
                     "price_rank", "price_dense_rank"))
    out = (p.join(ranks, (F.col("department_id") == F.col("_dept"))
                  & F.col("product_price").eqNullSafe(F.col("_price")))
           .select("department_id", "department_name", "product_id", "product_name",
                   "product_price", "price_rank", "price_dense_rank"))
    if max_price is not None:
        out = out.where(F.col("product_price") <= F.lit(max_price))
    return out.orderBy(F.col("department_id"), F.col("price_rank").desc())


DEPARTMENT_PRICE_RANK_SQL = """
SELECT d.department_id, d.department_name, p.product_id, p.product_name, p.product_price,
       CAST(rank() OVER (PARTITION BY d.department_id ORDER BY p.product_price DESC NULLS LAST) AS INT) AS price_rank,
       CAST(dense_rank() OVER (PARTITION BY d.department_id ORDER BY p.product_price DESC NULLS LAST) AS INT) AS price_dense_rank
FROM products p JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
"""


def most_expensive_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product whose price equals its category's maximum; ties kept, rank 1."""
    products = read_table(spark, data_dir, "products").where(F.col("product_price").isNotNull())
    top = products.groupBy("product_category_id").agg(F.max("product_price").alias("product_price"))
    return (products.join(broadcast_if_small(top), ["product_category_id", "product_price"])
            .select("product_category_id", "product_id", "product_name", "product_price",
                    F.lit(1).alias("rank")))


MOST_EXPENSIVE_PER_CATEGORY_SQL = """
SELECT product_category_id, product_id, product_name, product_price, 1 AS rank FROM products p
WHERE product_price = (SELECT max(product_price) FROM products q
                       WHERE q.product_category_id = p.product_category_id)
"""


def customers_with_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with their orders whose normalised status contains PENDING."""
    pending = orders(spark, data_dir).where(F.col("order_status").contains("PENDING"))
    customers = read_table(spark, data_dir, "customers").select("customer_id", "customer_fname")
    return (pending.join(customers, pending.order_customer_id == customers.customer_id)
            .select("customer_id", "customer_fname", "order_id", "order_status"))


CUSTOMERS_WITH_PENDING_ORDERS_SQL = f"""
WITH {ORDERS_CTE}
SELECT c.customer_id, c.customer_fname, o.order_id, o.order_status
FROM o JOIN customers c ON o.order_customer_id = c.customer_id
WHERE o.order_status LIKE '%PENDING%'
"""


def high_spend_customers(spark: SparkSession, data_dir: str, threshold: float = 200.0) -> DataFrame:
    """Customers with each of their orders whose total exceeds ``threshold``."""
    big = orders_with_totals(spark, data_dir).where(F.col("total") > F.lit(threshold))
    customers = read_table(spark, data_dir, "customers").select(
        "customer_id", "customer_fname", "customer_lname")
    return (big.join(customers, big.order_customer_id == customers.customer_id)
            .select("customer_id", "customer_fname", "customer_lname", "order_id",
                    F.col("total").alias("order_total")))


HIGH_SPEND_CUSTOMERS_SQL = f"""
WITH {ORDERS_CTE},
t AS (SELECT o.order_id, o.order_customer_id, CAST(sum(l.amount) AS DECIMAL(20,2)) AS total
      FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2)
SELECT c.customer_id, c.customer_fname, c.customer_lname, t.order_id, t.total AS order_total
FROM t JOIN customers c ON c.customer_id = t.order_customer_id WHERE t.total > 200
"""


def city_large_order_customers(spark: SparkSession, data_dir: str,
                               threshold: float = 100.0) -> DataFrame:
    """Per city as stored, distinct customers with a non-PENDING order above ``threshold``."""
    big = (orders_with_totals(spark, data_dir)
           .where((F.col("total") > F.lit(threshold))
                  & (F.col("order_status").isNull() | (F.col("order_status") != "PENDING")))
           .select(F.col("order_customer_id").alias("customer_id")).distinct())
    customers = read_table(spark, data_dir, "customers").select("customer_id", "customer_city")
    return (customers.join(big, "customer_id", "left_semi")
            .groupBy("customer_city").agg(F.count(F.lit(1)).alias("customer_count")))


CITY_LARGE_ORDER_CUSTOMERS_SQL = f"""
WITH {ORDERS_CTE},
t AS (SELECT o.order_id, o.order_customer_id, o.order_status, sum(l.amount) AS total
      FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT c.customer_city, count(DISTINCT c.customer_id) AS customer_count
FROM t JOIN customers c ON c.customer_id = t.order_customer_id
WHERE t.total > 100 AND (t.order_status IS NULL OR t.order_status <> 'PENDING')
GROUP BY 1
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue; lower id wins ties."""
    revenue = (lines(spark, data_dir, "product_id", "amount").groupBy("product_id")
               .agg(F.sum("amount").cast(MONEY).alias("revenue")))
    products = read_table(spark, data_dir, "products").select("product_id", "product_name")
    ranked = revenue.join(products, "product_id")
    return top_k(ranked, k, [F.col("revenue").desc(), F.col("product_id").asc()]).select(
        "product_id", "product_name", "revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {ORDERS_CTE}
SELECT l.product_id, p.product_name, CAST(sum(l.amount) AS DECIMAL(20,2)) AS revenue
FROM l JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2 ORDER BY revenue DESC, product_id LIMIT 10
"""


def customer_name_counts(spark: SparkSession, data_dir: str, prefix: str = "M") -> DataFrame:
    """Customers whose first name starts with ``prefix``, per state and per (city, name)."""
    customers = (read_table(spark, data_dir, "customers")
                 .where(F.col("customer_fname").startswith(prefix)))
    sets = customers.groupingSets(
        [["customer_state"], ["customer_city", "customer_fname"]],
        "customer_state", "customer_city", "customer_fname")
    return (sets.agg(F.count(F.lit(1)).alias("customer_count"),
                     F.grouping_id("customer_state", "customer_city", "customer_fname").alias("_g"))
            .select(F.when(F.col("_g") == 3, "state").otherwise("city").alias("level"),
                    "customer_state", "customer_city", "customer_fname", "customer_count"))


CUSTOMER_NAME_COUNTS_SQL = """
SELECT 'state' AS level, customer_state, NULL AS customer_city, NULL AS customer_fname,
       count(*) AS customer_count
FROM customers WHERE starts_with(customer_fname, 'M') GROUP BY customer_state
UNION ALL
SELECT 'city', NULL, customer_city, customer_fname, count(*)
FROM customers WHERE starts_with(customer_fname, 'M') GROUP BY customer_city, customer_fname
"""


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id from the re-sending feed, values unchanged."""
    return read_table(spark, data_dir, "shop_orders").distinct()


DEDUPE_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose id appears in no order line (anti join)."""
    line_orders = read_table(spark, data_dir, "order_items").select(
        F.col("order_item_order_id").alias("order_id"))
    return (orders(spark, data_dir).join(line_orders, "order_id", "left_anti")
            .select("order_id", "order_date", "order_customer_id", "order_status"))


ORDERS_WITHOUT_ITEMS_SQL = f"""
WITH {ORDERS_CTE}
SELECT order_id, order_date, order_customer_id, order_status FROM o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""


def customer_order_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and orders matched on customer id, unmatched rows of both sides kept.

    Orders are joined to customers first and customers without orders are added, because
    Spark can split a busy customer in a left join but not in a full one.
    """
    customers = read_table(spark, data_dir, "customers").select("customer_id", "customer_fname")
    o = orders(spark, data_dir, "order_customer_id", "order_status")
    columns = ["customer_id", "customer_fname", "order_id", "order_customer_id", "order_status"]
    buyers = o.select(F.col("order_customer_id").alias("customer_id")).distinct()
    idle = customers.join(buyers, "customer_id", "left_anti")
    return (o.join(customers, customers.customer_id == o.order_customer_id, "left").select(*columns)
            .unionByName(idle, allowMissingColumns=True))


CUSTOMER_ORDER_FULL_JOIN_SQL = f"""
WITH {ORDERS_CTE}
SELECT c.customer_id, c.customer_fname, o.order_id, o.order_customer_id, o.order_status
FROM customers c FULL OUTER JOIN o ON c.customer_id = o.order_customer_id
"""


def order_status_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per normalised status, null as its own row."""
    return (orders(spark, data_dir, "order_status").groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("order_status")))


ORDER_STATUS_FREQUENCY_SQL = f"""
WITH {ORDERS_CTE}
SELECT order_status, count(*) AS order_count FROM o GROUP BY 1
"""


def lines_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines joined to their product's category and department (inner joins).

    The product-to-department map is built first from the small dimension tables and
    joined to the lines once. It is broadcast only when its size is checked to be small;
    otherwise the join shuffles and adaptive execution splits the best-seller's skewed
    partition.
    """
    products = read_table(spark, data_dir, "products").select(
        "product_id", F.col("product_category_id").alias("category_id"))
    categories = read_table(spark, data_dir, "categories").select(
        "category_id", F.col("category_department_id").alias("department_id"))
    departments = read_table(spark, data_dir, "departments")
    product_dept = products.join(categories, "category_id").join(departments, "department_id")
    return lines(spark, data_dir).join(broadcast_if_small(product_dept), "product_id")


def revenue_rollup_department_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per (department, category), per department and in total."""
    ld = lines_with_department(spark, data_dir)
    return (ld.rollup("department_id", "category_id")
            .agg(F.grouping_id("department_id", "category_id").cast("int").alias("grouping_level"),
                 F.sum("amount").cast(MONEY).alias("revenue"),
                 F.count(F.lit(1)).alias("line_count"))
            .select("department_id", "category_id", "grouping_level", "revenue", "line_count"))


REVENUE_ROLLUP_DEPARTMENT_CATEGORY_SQL = f"""
WITH {ORDERS_CTE},
x AS (SELECT c.category_department_id AS department_id, c.category_id, l.amount
      FROM l JOIN products p ON p.product_id = l.product_id
      JOIN categories c ON c.category_id = p.product_category_id
      JOIN departments d ON d.department_id = c.category_department_id)
SELECT department_id, category_id, CAST(grouping(department_id, category_id) AS INT) AS grouping_level,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS line_count
FROM x GROUP BY ROLLUP (department_id, category_id)
"""


def revenue_cube_status_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order counts for every subset of (status, month, department).

    Lines are first combined per (order, department). The rows of an order lie in one partition,
    so each subset is grouped per order there, and an order counts once in every group that it
    has rows in. Only the groups' sums are then moved, never one row per order and subset.
    """
    o = orders(spark, data_dir).select(
        "order_id", "order_status", utc_month_start("order_date").alias("order_month"))
    sold = lines_with_department(spark, data_dir)
    # A task holds its rows once for each subset, so it gets fewer of them.
    partitions = partitions_for(read_table(spark, data_dir, "order_items"), ROWS_PER_TASK // 4)
    if partitions:
        sold = sold.repartition(partitions, "order_id")
    per_order_dept = (sold.groupBy("order_id", "department_name")
                      .agg(F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n"),
                           F.min("amount").alias("_min"), F.max("amount").alias("_max")))
    x = per_order_dept.join(o, "order_id")
    dims = ["order_status", "order_month", "department_name"]

    def subset(left_out: int):
        kept = [F.lit(None).cast(x.schema[d].dataType) if left_out >> i & 1 else F.col(d) for i, d in zip((2, 1, 0), dims)]
        return F.struct(F.lit(left_out).alias("grouping_id"), *[c.alias(d) for c, d in zip(kept, dims)])

    per_order = (x.select("order_id", "_sum", "_n", "_min", "_max", F.inline(F.array(*[subset(i) for i in range(8)])))
                 .groupBy("order_id", "grouping_id", *dims)
                 .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.min("_min").alias("_min"), F.max("_max").alias("_max")))
    return (per_order.groupBy(*dims, "grouping_id")
            .agg(F.sum("_sum").cast(MONEY).alias("revenue"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.min("_min").alias("min_amount"), F.max("_max").alias("max_amount"),
                 (F.sum("_sum") / F.sum("_n")).cast("double").alias("avg_amount")))


REVENUE_CUBE_STATUS_MONTH_SQL = f"""
WITH {ORDERS_CTE},
x AS (SELECT o.order_status, date_trunc('month', o.order_day) AS order_month, d.department_name,
             o.order_id, l.amount
      FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON p.product_id = l.product_id
      JOIN categories c ON c.category_id = p.product_category_id
      JOIN departments d ON d.department_id = c.category_department_id)
SELECT order_status, CAST(order_month AS DATE) AS order_month, department_name,
       CAST(grouping(order_status, order_month, department_name) AS INT) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT order_id) AS order_count,
       min(amount) AS min_amount, max(amount) AS max_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM x GROUP BY CUBE (order_status, order_month, department_name)
"""


def monthly_status_pivot(spark: SparkSession, data_dir: str,
                         statuses: Sequence[str] = KNOWN_STATUSES) -> DataFrame:
    """Orders per month, one column per known status plus the total.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    o = orders(spark, data_dir).select(utc_month_start("order_date").alias("order_month"),
                                       "order_status")
    counts = [F.count_if(F.col("order_status") == s).alias(s.lower()) for s in statuses]
    return (o.groupBy("order_month").agg(*counts, F.count(F.lit(1)).alias("total"))
            .orderBy("order_month"))


MONTHLY_STATUS_PIVOT_SQL = f"""
WITH {ORDERS_CTE}
SELECT CAST(date_trunc('month', order_day) AS DATE) AS order_month,
""" + ",\n".join(f"  count(*) FILTER (WHERE order_status = '{s}') AS {s.lower()}"
                 for s in KNOWN_STATUSES) + """,
  count(*) AS total
FROM o GROUP BY 1
"""


def customer_status_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id: distinct orders and the sorted set of statuses they had."""
    return (orders(spark, data_dir)
            .groupBy(F.col("order_customer_id").alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sort_array(F.collect_set("order_status")).alias("statuses")))


def category_product_names(spark: SparkSession, data_dir: str, sep: str = " | ") -> DataFrame:
    """Per category, its trimmed product names joined in product id order."""
    products = read_table(spark, data_dir, "products")
    return (products.groupBy("product_category_id")
            .agg(F.sort_array(F.collect_list(F.struct("product_id", F.trim("product_name").alias("n"))))
                 .alias("_p"), F.count(F.lit(1)).alias("product_count"))
            .select("product_category_id",
                    F.array_join(F.transform("_p", lambda s: s["n"]), sep).alias("product_names"),
                    "product_count"))


CATEGORY_PRODUCT_NAMES_SQL = """
SELECT product_category_id, string_agg(trim(product_name), ' | ' ORDER BY product_id) AS product_names,
       count(*) AS product_count
FROM products GROUP BY 1
"""


def returning_customers(spark: SparkSession, data_dir: str, first_year: int = 2023,
                        second_year: int = 2024) -> DataFrame:
    """Customer ids with an order in each of the two years."""
    raw = read_table(spark, data_dir, "shop_orders").select(
        F.col("order_customer_id").alias("customer_id"), utc_year("order_date").alias("y"))
    return (raw.where(F.col("y").isin(first_year, second_year))
            .groupBy("customer_id").agg(F.count_distinct("y").alias("_years"))
            .where(F.col("_years") == 2).select("customer_id"))


RETURNING_CUSTOMERS_SQL = """
SELECT order_customer_id AS customer_id FROM shop_orders
WHERE year(timezone('UTC', order_date)) = 2023
INTERSECT
SELECT order_customer_id FROM shop_orders WHERE year(timezone('UTC', order_date)) = 2024
"""


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose id occurs in no order line."""
    sold = read_table(spark, data_dir, "order_items").select(
        F.col("order_item_product_id").alias("product_id")).distinct()
    return (read_table(spark, data_dir, "products").join(sold, "product_id", "left_anti")
            .select("product_id", "product_category_id", "product_name", "product_price"))


UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_category_id, product_name, product_price FROM products
WHERE product_id NOT IN (SELECT order_item_product_id FROM order_items)
"""


def customer_cohort_count(spark: SparkSession, data_dir: str,
                          states: Sequence[str] = ("CA", "TX"), threshold: float = 1000.0) -> DataFrame:
    """Number of customers from ``states`` whose total spend exceeds ``threshold``."""
    spend = customer_revenue(spark, data_dir).where(F.col("revenue") > F.lit(threshold))
    customers = (read_table(spark, data_dir, "customers")
                 .where(F.upper(F.trim("customer_state")).isin(list(states)))
                 .select("customer_id"))
    return customers.join(spend, "customer_id").agg(F.count(F.lit(1)).alias("customer_count"))


CUSTOMER_COHORT_COUNT_SQL = f"""
WITH {ORDERS_CTE},
s AS (SELECT o.order_customer_id AS customer_id, sum(l.amount) AS spend
      FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1)
SELECT count(*) AS customer_count FROM customers c JOIN s ON s.customer_id = c.customer_id
WHERE upper(trim(c.customer_state)) IN ('CA', 'TX') AND s.spend > 1000
"""


def commission_split(spark: SparkSession, data_dir: str,
                     years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Each order's total split equally among its distinct products, pivoted by year."""
    ls = lines(spark, data_dir)
    per_order = ls.groupBy("order_id").agg(
        F.sum("amount").alias("total"), F.collect_set("product_id").alias("reps"))
    o = orders(spark, data_dir).select("order_id", utc_year("order_date").alias("year"))
    shares = (per_order.join(o, "order_id")
              .select("year", F.explode("reps").alias("product_id"),
                      (F.col("total").cast("double") / F.size("reps")).alias("share")))
    cols = [F.coalesce(F.sum(F.when(F.col("year") == y, F.col("share"))), F.lit(0.0)).alias(f"y{y}")
            for y in years]
    return shares.groupBy("product_id").agg(*cols)


COMMISSION_SPLIT_SQL = f"""
WITH {ORDERS_CTE},
t AS (SELECT l.order_id, year(o.order_day) AS y, sum(l.amount) AS total,
             count(DISTINCT l.product_id) AS reps
      FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2),
s AS (SELECT DISTINCT l.order_id, l.product_id FROM l)
SELECT s.product_id,
       coalesce(sum(CASE WHEN t.y = 2023 THEN CAST(t.total AS DOUBLE) / t.reps END), 0.0) AS y2023,
       coalesce(sum(CASE WHEN t.y = 2024 THEN CAST(t.total AS DOUBLE) / t.reps END), 0.0) AS y2024
FROM s JOIN t ON s.order_id = t.order_id GROUP BY 1
"""


def names_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal code as stored, the sorted 'lname,fname' strings of its customers."""
    customers = read_table(spark, data_dir, "customers").where(F.col("customer_zipcode").isNotNull())
    return (customers.groupBy("customer_zipcode")
            .agg(F.sort_array(F.collect_list(
                F.concat_ws(",", "customer_lname", "customer_fname"))).alias("names"))
            .orderBy("customer_zipcode"))

"""How order totals spread: quantiles per product, intervals per status, and invoices in order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.columns import MONEY
from emberlake.functions.randoms import poisson_draws
from emberlake.operators.positions import with_positions, zip_by_position
from emberlake.operators.quantiles import approx_quantiles
from emberlake.plans.store import lines, order_partitions, order_totals, orders

RESAMPLES = 1000
SEED = 17
# Orders whose draws are in memory together.
ROWS_AT_ONCE = 200


def product_basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the tenth, fiftieth and ninetieth percentile of the totals of orders that contain it.

    Answers which products go into large baskets.
    """
    sold = lines(spark, data_dir, "product_id", "subtotal")
    totals = sold.groupBy("order_id").agg(F.sum("subtotal").alias("total"))
    baskets = sold.select("order_id", "product_id").distinct().join(totals, "order_id")
    found = approx_quantiles(baskets, ["product_id"], "total", [0.1, 0.5, 0.9], partitions=order_partitions(spark, data_dir))
    return found.select("product_id", F.col("n").alias("orders"), *[F.get("quantiles", F.lit(i)).alias(p) for i, p in enumerate(("p10", "p50", "p90"))])


def order_total_bootstrap(spark: SparkSession, data_dir: str, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """Mean order total per status with the interval that holds 95 % of the means of ``resamples`` resamples.

    In each resample an order counts a Poisson-distributed number of times, drawn from its id, so
    tasks need not know of each other's orders, and every run gives the same interval.
    """
    totals = (lines(spark, data_dir, "subtotal").groupBy("order_id").agg(F.sum("subtotal").alias("total"))
              .join(orders(spark, data_dir, "order_status"), "order_id"))
    means = totals.groupBy(F.col("order_status").alias("status")).agg(F.count(F.lit(1)).alias("orders"), F.avg("total").alias("mean_total"))

    def resampled(batches):
        for batch in batches:
            for status, rows in batch.groupby("order_status", dropna=False, sort=False):
                known, value = rows["total"].notna().to_numpy(dtype=np.float64), rows["total"].fillna(0).to_numpy()
                found = np.zeros((3, resamples))
                for i in range(0, len(rows), ROWS_AT_ONCE):
                    some = slice(i, i + ROWS_AT_ONCE)
                    times = poisson_draws(1, rows["key"].to_numpy()[some], resamples).astype(np.float64)
                    found += np.stack([np.ones_like(known[some]), known[some], value[some]]) @ times
                yield pd.DataFrame({"order_status": [None if pd.isna(status) else status], **dict(zip(("times", "known", "sums"), ([f] for f in found)))})

    drawn = (totals.select("order_status", F.xxhash64(F.lit(seed), "order_id").alias("key"), "total")
             .mapInPandas(resampled, "order_status string, times array<double>, known array<double>, sums array<double>")
             .select("order_status", F.posexplode(F.arrays_zip("times", "known", "sums")).alias("resample", "of"))
             .groupBy("order_status", "resample").agg(*[F.sum(f"of.{c}").alias(c) for c in ("times", "known", "sums")]).where("known > 0")
             .select("order_status", (F.col("sums") / F.col("times")).alias("mean")))
    bounds = drawn.groupBy("order_status").agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("p"))
    return (means.join(bounds, F.col("status").eqNullSafe(F.col("order_status")), "left")
            .select("status", "orders", "mean_total", F.get("p", F.lit(0)).alias("lower"), F.get("p", F.lit(1)).alias("upper")))


def order_invoices(spark: SparkSession, data_dir: str, numbers: DataFrame | None = None) -> DataFrame:
    """Completed and closed orders by date with an invoice number, and the sum billed so far.

    Numbers run from 1 without gaps, or are the first column of ``numbers`` in ascending order; then orders
    beyond its end get none and are left out.
    """
    billed = (orders(spark, data_dir, "order_date", "order_status").where(F.col("order_status").isin("COMPLETE", "CLOSED"))
              .join(order_totals(spark, data_dir), "order_id", "left")
              .select("order_id", "order_date", F.coalesce("total", F.lit(0)).cast(MONEY).alias("amount")))
    order = ["order_date", "order_id"]
    out = with_positions(billed, order, "invoice_no", {"billed_to_date": "amount"})
    if numbers is not None:
        number = numbers.columns[0]
        out = zip_by_position(out.drop("invoice_no"), order, numbers.select(F.col(number).alias("invoice_no")), ["invoice_no"])
    return out.select("invoice_no", "order_id", "order_date", "amount", F.col("billed_to_date").cast(MONEY).alias("billed_to_date"))


ORDER_INVOICES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE upper(trim(order_status)) IN ('COMPLETE', 'CLOSED')),
l AS (SELECT order_item_order_id AS order_id, sum(CAST(round(order_item_subtotal, 2) AS DECIMAL(20,2))) AS total
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT row_number() OVER w AS invoice_no, order_id, order_date, CAST(coalesce(total, 0) AS DECIMAL(20,2)) AS amount,
       CAST(sum(coalesce(total, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,2)) AS billed_to_date
FROM o LEFT JOIN l USING (order_id) WINDOW w AS (ORDER BY order_date, order_id)
"""

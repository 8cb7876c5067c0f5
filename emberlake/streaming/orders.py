"""Streaming ETL of order records into a status-partitioned, pipe-delimited table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.session import work_dir
from emberlake.streaming.logs import run_to_end

ORDER_TEXT_SCHEMA = "order_id BIGINT, order_date STRING, order_customer_id BIGINT, order_status STRING"


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """'order_id,order_date,order_customer_id,order_status' lines to typed columns."""
    f = F.split(F.col("value"), ",", -1)
    status = F.get(f, 3)
    return lines.select(F.get(f, 0).try_cast("bigint").alias("order_id"), F.get(f, 1).alias("order_date"),
                        F.get(f, 2).try_cast("bigint").alias("order_customer_id"),
                        F.when(status == "", None).otherwise(status).alias("order_status"))


def stream_orders_by_status(spark: SparkSession, source_dir: str, table: str = "orders_by_status",
                            state_dir: str | None = None) -> DataFrame:
    """Append arriving order lines to an external table partitioned by status.

    The table is created if absent; progress is kept in a checkpoint, so a restarted run
    with the same ``state_dir`` neither loses nor repeats rows. New partition folders are
    registered in the catalog after the run. Returns the table as read back.
    """
    base = state_dir or work_dir(spark, "orders-by-status")
    location = f"{base}/table"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ORDER_TEXT_SCHEMA}) USING csv "
              f"OPTIONS (sep '|') PARTITIONED BY (order_status) LOCATION '{location}'")
    lines = spark.readStream.text(source_dir)
    run_to_end(parse_order_lines(lines).writeStream.format("csv").option("sep", "|")
               .partitionBy("order_status").option("path", location)
               .option("checkpointLocation", f"{base}/checkpoint"))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table).select("order_id", "order_date", "order_customer_id", "order_status")

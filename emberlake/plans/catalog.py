"""Catalog and file-format jobs: importing the store tables, listing the catalog,
converting formats and key-value sequence files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.columns import utc_text
from emberlake.session import publish, work_dir
from emberlake.sources.formats import FORMAT_CODECS, delimited_lines, read_copy, write_copy
from emberlake.sources.tables import SCHEMAS, STORE_TABLES, read_table


def new_database() -> str:
    return f"store_{uuid.uuid4().hex[:12]}"


def retail_tables_import(spark: SparkSession, data_dir: str, database: str | None = None,
                         overwrite: bool = False, out_dir: str | None = None) -> DataFrame:
    """Copy the six store tables into managed catalog tables and delimited files; report
    each copy's rows and columns as read back by name.

    Without ``overwrite`` a table or folder that already exists is an error. Without a
    ``database`` the tables go to a new one. View: ``store_file_copies``, the rows and columns
    that the delimited files give when they are read back typed.
    """
    database = database or new_database()
    base = out_dir or work_dir(spark, "store-import")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base}/warehouse'")
    mode = "overwrite" if overwrite else "errorifexists"
    rows, files = [], []
    for name in STORE_TABLES:
        src = read_table(spark, data_dir, name)
        src.write.mode(mode).format("parquet").saveAsTable(f"{database}.{name}")
        delimited_lines(src, "|").write.mode(mode).text(f"{base}/files/{name}")
        back = spark.table(f"{database}.{name}")
        rows.append((name, back.count(), len(back.columns)))
        back = read_copy(spark, f"{base}/files/{name}", "text", SCHEMAS[name])
        files.append((name, back.count(), len(back.columns)))
    report = "table_name string, row_count bigint, column_count int"
    publish(spark.createDataFrame(files, report), "store_file_copies")
    return spark.createDataFrame(rows, report)


def store_catalog_inventory(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Columns of every store table as the catalog registers them, with DDL checked."""
    database = database or new_database()
    retail_tables_import(spark, data_dir, database)
    rows = []
    for name in STORE_TABLES:
        spark.sql(f"SHOW CREATE TABLE {database}.{name}").collect()
        for pos, c in enumerate(spark.catalog.listColumns(name, database), start=1):
            rows.append((name, c.name, pos, c.dataType.lower(), bool(c.nullable)))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, "
                                       "data_type string, nullable boolean")


def orders_format_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the orders in every format and codec, read each back, and check it."""
    base = out_dir or work_dir(spark, "orders-formats")
    orders = read_table(spark, data_dir, "shop_orders")
    result = None
    for fmt, codec in FORMAT_CODECS:
        path = f"{base}/{fmt}-{codec}"
        write_copy(orders, path, fmt, codec)
        back = read_copy(spark, path, fmt, SCHEMAS["shop_orders"])
        stats = back.agg(F.count(F.lit(1)).alias("row_count"),
                         F.sum(F.col("order_id").cast("decimal(38,0)")).cast("decimal(38,0)").alias("id_sum"),
                         F.count_if(F.col("order_status").isNull()).alias("null_status"))
        stats = stats.select(F.lit(fmt).alias("format"), F.lit(codec).alias("codec"), "*")
        result = stats if result is None else result.unionByName(stats)
    return result


def order_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(key = order_id text, value = the four fields joined by ',') per shop_orders row."""
    o = read_table(spark, data_dir, "shop_orders")
    value = F.concat_ws(",", F.col("order_id").cast("string"), utc_text("order_date"),
                        F.col("order_customer_id").cast("string"), F.coalesce("order_status", F.lit("")))
    return o.select(F.col("order_id").cast("string").alias("key"), value.alias("value"))


def binary_record_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders as text key-value and bzip2 binary sequence files, read back and compared.

    Sequence files have no DataFrame source, so this is the one job that uses the RDD
    API; rows are matched between the two copies by value with multiplicity.
    """
    base = out_dir or work_dir(spark, "orders-seq")
    records = order_text_records(spark, data_dir)
    records.rdd.map(lambda r: (r.key, r.value)).saveAsSequenceFile(f"{base}/text")
    (records.rdd.map(lambda r: (None, bytearray(r.value.encode("utf-8"))))
     .saveAsSequenceFile(f"{base}/binary", compressionCodecClass="org.apache.hadoop.io.compress.BZip2Codec"))
    sc = spark.sparkContext
    text = spark.createDataFrame(sc.sequenceFile(f"{base}/text", "org.apache.hadoop.io.Text",
                                                 "org.apache.hadoop.io.Text"), "key string, value string")
    binary = spark.createDataFrame(
        sc.sequenceFile(f"{base}/binary", "org.apache.hadoop.io.NullWritable",
                        "org.apache.hadoop.io.BytesWritable").map(lambda kv: (bytes(kv[1]).decode("utf-8"),)),
        "value string")
    t_counts = text.groupBy("key", "value").agg(F.count(F.lit(1)).alias("_nt"))
    b_counts = binary.groupBy("value").agg(F.count(F.lit(1)).alias("_nb"))
    same = t_counts.join(b_counts, "value", "full").select(
        "value", F.coalesce("_nt", F.lit(0)).alias("_nt"), F.coalesce("_nb", F.lit(0)).alias("_nb"))
    return (binary.join(same, "value", "left")
            .select(F.substring_index("value", ",", 1).alias("key"), "value",
                    (F.col("_nt") == F.col("_nb")).alias("same")))

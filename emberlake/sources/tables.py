"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference and fails fast on drift; Parquet still
prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Column names and Spark SQL types of every input table, in table column order.
SCHEMAS: dict[str, str] = {
    "departments": "department_id INT, department_name STRING",
    "categories": "category_id INT, category_department_id INT, category_name STRING",
    "products": (
        "product_id BIGINT, product_category_id INT, product_name STRING, "
        "product_description STRING, product_price DOUBLE, product_image STRING"),
    "customers": (
        "customer_id BIGINT, customer_fname STRING, customer_lname STRING, "
        "customer_email STRING, customer_password STRING, customer_street STRING, "
        "customer_city STRING, customer_state STRING, customer_zipcode STRING"),
    "shop_orders": (
        "order_id BIGINT, order_date TIMESTAMP, order_customer_id BIGINT, order_status STRING"),
    "order_items": (
        "order_item_id BIGINT, order_item_order_id BIGINT, order_item_product_id BIGINT, "
        "order_item_quantity INT, order_item_subtotal DOUBLE, order_item_product_price DOUBLE"),
    "access_log": "file_name STRING, line_no BIGINT, line STRING",
    "bike_stations": (
        "station_id INT, name STRING, lat DOUBLE, long DOUBLE, dockcount INT, "
        "landmark STRING, installation STRING"),
    "bike_trips": (
        "trip_id BIGINT, duration INT, start_date STRING, start_station STRING, "
        "start_terminal INT, end_date STRING, end_station STRING, end_terminal INT, "
        "bike_no INT, subscriber_type STRING, zip_code STRING"),
    "posts": (
        "post_type INT, post_id BIGINT, accepted_answer BIGINT, parent_id BIGINT, "
        "score INT, tag STRING"),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

STORE_TABLES = ("departments", "categories", "products", "customers", "shop_orders", "order_items")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class FileTables:
    """Input tables in another format: one folder of files per table below ``folder``."""

    folder: str
    format: str = "csv"
    options: Mapping[str, str | bool] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).format(self.format).options(**self.options).load(f"{self.folder}/{name}")

    def write(self, table: DataFrame, name: str) -> None:
        table.write.format(self.format).options(**self.options).save(f"{self.folder}/{name}")


def delimited_tables(folder: str, sep: str, **options: str | bool) -> FileTables:
    r"""Delimited text with a header; null is ``\N``, times keep their microseconds, and texts their outer blanks."""
    return FileTables(folder, "csv", {"sep": sep, "header": True, "quote": '"', "escape": '"', "nullValue": "\\N", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                      "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, **options})


@dataclass(frozen=True)
class CatalogTables:
    """Input tables registered in a catalog database."""

    database: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(f"{self.database}.{name}")


def read_table(spark: SparkSession, data_dir: str | FileTables | CatalogTables, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    ``data_dir`` is the folder of the tables' Parquet files, or says where else and how they are stored; so every
    job runs on delimited text or on catalog tables as well.
    """
    if not isinstance(data_dir, str):
        return data_dir.read(spark, name)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

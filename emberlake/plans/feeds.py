"""Delimited feeds loaded into catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


def fitting_rows(lines: DataFrame, schema: StructType, sep: str = ",", col: str = "value") -> DataFrame:
    """Text lines as typed rows, without lines that have other than the declared fields.

    A line fits if it has as many fields as ``schema`` and each is empty (null) or can be
    read as its type. The test covers all fields, whichever columns are used later.
    """
    rows = lines.select(F.split(F.col(col), rf"\Q{sep}\E", -1).alias("f"))
    raw = [F.get("f", F.lit(i)) for i in range(len(schema.fields))]
    fits = [(r == "") | r.try_cast(f.dataType).isNotNull() for r, f in zip(raw, schema.fields)]
    return (rows.where(reduce(lambda x, y: x & y, fits, F.size("f") == len(raw)))
            .select(*[F.when(r != "", r.try_cast(f.dataType)).alias(f.name) for r, f in zip(raw, schema.fields)]))


def append_file(spark: SparkSession, path: str, table: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Appends the fitting lines of text files to ``table``, made if absent; returns the table."""
    fitting_rows(spark.read.text(path), schema, sep).write.mode("append").format("parquet").saveAsTable(table)
    return spark.table(table)


def read_untyped_feed(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated files with a header and quoted fields; types are found from all values."""
    feed = spark.read.csv(path, header=True, inferSchema=True, multiLine=True, quote='"', escape='"')
    return feed.select(*[F.col(f"`{f.name}`").cast("double").alias(f.name) if isinstance(f.dataType, DecimalType)
                         else F.col(f"`{f.name}`") for f in feed.schema.fields])


def import_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stores a feed as a snappy Parquet table unless the table exists; reports its columns.

    ``column_name, position, data_type, filled_rows``: rows are filled where the value is
    neither null nor empty.
    """
    if not spark.catalog.tableExists(table):
        read_untyped_feed(spark, path).write.format("parquet").option("compression", "snappy").saveAsTable(table)
    stored = spark.table(table)
    fields = stored.schema.fields
    filled = stored.agg(*[F.count_if(F.col(f"`{f.name}`").cast("string") != "").alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("filled_rows"))
            for i, f in enumerate(fields)]
    return filled.select(F.inline(F.array(*rows)))


def activation_records(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """``account_number, model`` of each activation element in a folder of XML files.

    Each pair is also saved in ``out_dir`` as a text line, joined by a hyphen.
    """
    found = (spark.read.format("xml").schema("`account-number` bigint, model string")
             .options(rowTag="activation", ignoreSurroundingSpaces=False, recursiveFileLookup=True).load(path)
             .select(F.col("account-number").alias("account_number"), "model"))
    found.select(F.concat_ws("-", F.col("account_number").cast("string"), F.coalesce("model", F.lit("")))).write.text(out_dir)
    return found

"""Web access log lines in Common Log Format, parsed with Spark's regular expressions.

The same column expressions work on a batch DataFrame and on a stream, so the batch
and streaming jobs share one definition of a well-formed line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# IP, ident, user, [time], "method path protocol", status, bytes; the rest is ignored.
LOG_PATTERN = (r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
               r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+)')
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

PARSED_COLUMNS = ("ip", "identd", "user_id", "request_time", "method", "endpoint", "protocol",
                  "status", "bytes")


def _group(i: int, line: str) -> Column:
    return F.regexp_extract(F.col(line), LOG_PATTERN, i)


def with_parsed_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds the nine typed request columns and ``parsed`` (false for unparsable lines)."""
    matched = F.coalesce(F.col(line).rlike(LOG_PATTERN), F.lit(False))
    time = F.try_to_timestamp(_group(4, line), F.lit(LOG_TIME_FORMAT))
    out = df.select(
        "*",
        _group(1, line).alias("ip"), _group(2, line).alias("identd"), _group(3, line).alias("user_id"),
        time.alias("request_time"),
        _group(5, line).alias("method"), _group(6, line).alias("endpoint"),
        _group(7, line).alias("protocol"),
        _group(8, line).try_cast("int").alias("status"),
        _group(9, line).try_cast("bigint").alias("bytes"),
        (matched & time.isNotNull()).alias("parsed"))
    return out


def parse_lines(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split log rows into (parsed requests, rejected rows)."""
    p = with_parsed_fields(df, line)
    good = p.where("parsed").drop("parsed")
    bad = p.where(~F.col("parsed")).select(*df.columns)
    return good, bad


def space_fields(line: str = "line") -> Column:
    """The line split on single spaces."""
    return F.split(F.col(line), " ")


def user_field(line: str = "line") -> Column:
    """Third space-separated field (the user), null when the line has fewer fields."""
    return F.get(space_fields(line), 2)


def ip_field(line: str = "line") -> Column:
    return F.get(space_fields(line), 0)

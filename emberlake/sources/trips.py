"""Bike-share trip and station records: typing of the raw text fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trip times are US-style text in UTC, e.g. 8/29/2023 14:13.
TRIP_TIME_FORMAT = "M/d/yyyy H:mm"


def parse_us_time(c: str | Column) -> Column:
    """'M/d/yyyy H:mm' text in UTC to a timestamp (null when it does not parse).

    An explicit offset is appended, so the result does not depend on the session zone.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(F.concat(F.trim(text), F.lit(" +0000")), F.lit(TRIP_TIME_FORMAT + " Z"))


def parse_us_date(c: str | Column) -> Column:
    """'M/d/yyyy' text to a date (null when it does not parse)."""
    text = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.try_to_timestamp(F.concat(F.trim(text), F.lit(" +0000")), F.lit("M/d/yyyy Z")))


def postal_code(c: str | Column) -> Column:
    """Trimmed five-digit postal code, else null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(r"^[0-9]{5}$"), t)


def typed_trips(trips: DataFrame) -> DataFrame:
    """Trips with repeated ids kept once, parsed start_ts and end_ts, and a clean zip_code."""
    return (trips.distinct()
            .withColumn("start_ts", parse_us_time("start_date"))
            .withColumn("end_ts", parse_us_time("end_date"))
            .withColumn("zip_code", postal_code("zip_code")))

"""Column expressions shared by the jobs.

All helpers return ``pyspark.sql.Column`` built from Spark's own functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"

# Characters that separate word tokens: anything but a Unicode letter, digit or underscore.
NON_WORD = r"[^\p{L}\p{N}_]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_status(c: str | Column) -> Column:
    """Order status trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def utc_date(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(col(ts)), F.lit(86400)) / 3600).cast("int")


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts))


def utc_month_start(ts: str | Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def utc_text(ts: str | Column) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    seconds = F.unix_seconds(col(ts))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    secs = F.pmod(seconds, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d", F.date_format(day, "yyyy-MM-dd"),
        F.floor(secs / 3600), F.floor(F.pmod(secs, F.lit(3600)) / 60), F.pmod(secs, F.lit(60)))


def cents(c: str | Column) -> Column:
    """A floating-point money value rounded to the nearest cent, as an exact decimal."""
    return F.round(col(c), 2).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    return F.sum(col(c)).cast(MONEY)


def blank_to_null(c: str | Column) -> Column:
    t = F.trim(col(c))
    return F.when(t == "", None).otherwise(t)


def word_tokens(text: str | Column, lower: bool = True) -> Column:
    """Array of word tokens: split at every non-word character, empty tokens dropped."""
    t = F.lower(col(text)) if lower else col(text)
    return F.array_remove(F.split(t, NON_WORD), "")


def space_tokens(text: str | Column) -> Column:
    """Array of white-space separated tokens, empty ones dropped."""
    return F.array_remove(F.split(col(text), r"\s+"), "")


def haversine_miles(lat1, lon1, lat2, lon2, radius: Column | float | None = None) -> Column:
    """Great-circle distance in miles; angles in degrees.

    The default radius, ``3963 - 13 sin(lat1)``, approximates the earth's flattening.
    """
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    r = F.lit(3963.0) - F.lit(13.0) * F.sin(p1) if radius is None else (
        radius if isinstance(radius, Column) else F.lit(float(radius)))
    return r * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def is_integer_text(c: str | Column) -> Column:
    return col(c).rlike(r"^-?[0-9]+$")

"""User-defined functions: vectorised (Arrow-batched) pandas UDFs and their SQL names.

These are the only places where Python runs on rows; each call receives a whole Arrow
batch, not a single value.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from decimal import Decimal
from itertools import accumulate

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

_NOT_ALNUM = re.compile(r"[^a-z0-9]+")


def slugify(name: str | None) -> str | None:
    """URL slug: trimmed, lower-cased, non-alphanumeric runs to '-', no edge dashes."""
    if name is None:
        return None
    return _NOT_ALNUM.sub("-", name.strip().lower()).strip("-")


@F.pandas_udf(StringType())
def slug_udf(names: pd.Series) -> pd.Series:
    return names.map(slugify, na_action="ignore")


def register_slug(spark: SparkSession, name: str = "product_slug") -> str:
    """Register the slug function for SQL under ``name``."""
    spark.udf.register(name, slug_udf)
    return name


@F.pandas_udf(DecimalType(20, 3))
def weighted_median(values: pd.Series, weights: pd.Series) -> Decimal | None:
    """Median of values repeated by weights; the mean of the two middle ones when even.

    Used after values are counted per group, so a group's input is its distinct values,
    not every row.
    """
    # Plain lists: most groups are small, and building a frame takes longer than their sort.
    pairs = sorted(zip(values.tolist(), weights.tolist()), key=lambda p: (p[0] is None, p[0]))
    upto = list(accumulate(int(w) for _, w in pairs))
    n = upto[-1] if upto else 0
    if n == 0:
        return None

    def kth(k: int) -> Decimal:
        return Decimal(pairs[bisect_left(upto, k)][0])

    mid = (kth((n + 1) // 2) + kth(n // 2 + 1)) / 2 if n % 2 == 0 else kth((n + 1) // 2)
    return mid.quantize(Decimal("0.001"))

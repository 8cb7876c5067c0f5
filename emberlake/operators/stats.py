"""Statistical tests over DataFrames.

Counts, margins and sums are Spark aggregations; only the resulting scalars (a test
statistic and its degrees of freedom) reach the driver, where the distribution tail is
evaluated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(10_000):
        ap += 1
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-15:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cont_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(statistic: float, dof: int) -> float:
    """Upper tail of the chi-square distribution (regularised upper incomplete gamma)."""
    if dof <= 0 or statistic is None or math.isnan(statistic):
        return float("nan")
    a, x = dof / 2.0, statistic / 2.0
    if x <= 0:
        return 1.0
    if x < a + 1:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return _gamma_cont_fraction(a, x)


def kolmogorov_sf(lam: float) -> float:
    """P(K > lam) for the asymptotic Kolmogorov distribution."""
    if lam <= 0:
        return 1.0
    if lam < 1.18:
        # Jacobi-theta form converges fast for small arguments.
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * lam * lam)) for k in range(1, 50))
        return max(0.0, 1.0 - math.sqrt(2 * math.pi) / lam * s)
    s = sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    return min(1.0, max(0.0, 2 * s))


def chi_square_independence(df: DataFrame, a: str, b: str) -> tuple[float, int]:
    """Pearson statistic and degrees of freedom of the full a-by-b table of row counts.

    Uses sum(O^2 / E) - N over the observed cells only; empty cells contribute nothing
    to that form, so the full table never has to be materialised.
    """
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("_o"))
    rows = cells.groupBy(a).agg(F.sum("_o").alias("_r"))
    cols = cells.groupBy(b).agg(F.sum("_o").alias("_c"))
    joined = cells.join(rows, a).join(cols, b)
    s, n, n_rows, n_cols = joined.agg(
        F.sum(F.col("_o").cast("double") / F.col("_r") * (F.col("_o").cast("double") / F.col("_c"))), F.sum("_o"),
        F.count_distinct(a), F.count_distinct(b)).collect()[0]
    if not n:
        return float("nan"), 0
    return float(s * n - n), int((n_rows - 1) * (n_cols - 1))


def chi_square_uniform(counts: DataFrame, count_col: str) -> tuple[float, int]:
    """Goodness of fit of category counts against equal expected counts."""
    k, total, sq = counts.agg(F.count(F.lit(1)), F.sum(count_col),
                              F.sum(F.pow(F.col(count_col).cast("double"), 2))).collect()[0]
    if not k:
        return float("nan"), 0
    expected = total / k
    # sum((o - e)^2 / e) = sum(o^2) / e - total
    return float(sq / expected - total), int(k - 1)

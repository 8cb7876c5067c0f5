"""Approximate quantiles of any numeric column per group, by an aggregate whose partial states merge.

A state is a sorted list of values with weights. Tasks make states of the rows they read, and
states are merged in two steps, so no task ever sees all rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from emberlake.operators.frames import spread

POINTS = 1000
# Values that a task gathers before it makes states of them.
HELD = 500_000
SALTS = 64

_STATE = StructType([StructField("values", ArrayType(DoubleType())), StructField("weights", ArrayType(LongType()))])


def summary(values: np.ndarray, weights: np.ndarray, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """At most ``points`` of the values, each with the weight of those it stands for.

    No rank moves by more than one part in ``points`` of the total weight.
    """
    order = np.argsort(values, kind="stable")
    values, weights = values[order], weights[order]
    if len(values) <= points:
        return values, weights
    upto = np.cumsum(weights)
    part = (upto - 1) * points // upto[-1]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    middle = (first + np.append(first[1:], len(values)) - 1) // 2
    return values[middle], np.add.reduceat(weights, first)


def quantiles_of(values: np.ndarray, weights: np.ndarray, shares: Sequence[float]) -> list[float]:
    """For each share, the least value that so much of the weight lies at or below."""
    upto = np.cumsum(weights)
    return values[np.searchsorted(upto, np.maximum(1, np.ceil(np.array(shares) * upto[-1] - 1e-9)))].tolist()


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float], points: int = POINTS,
                     partitions: int | None = None) -> DataFrame:
    """``keys``, ``n`` (values that aren't null) and ``quantiles``, an array in the order of ``shares``.

    Groups of up to ``points`` values have exact quantiles. In others, ranks are off by up to one
    part in ``points`` for each of the few merges. Groups without values have no row.
    States are merged in ``partitions`` partitions, or in the session's number of them.
    """
    keys = list(keys)

    def states(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        out = []
        for _, group in rows.groupby(keys, dropna=False, sort=False).indices.items():
            values, weights = summary(rows[value].to_numpy()[group], np.ones(len(group), dtype=np.int64), points)
            out.append((group[0], values, weights))
        first, values, weights = zip(*out)
        return rows.loc[list(first), keys].assign(values=list(values), weights=list(weights))

    def partial(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= HELD:
                yield states(held)
                held, size = [], 0
        if size:
            yield states(held)

    @F.pandas_udf(_STATE)
    def merged(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        both = [summary(np.concatenate(v), np.concatenate(w), points) for v, w in zip(values, weights)]
        return pd.DataFrame({"values": [v for v, _ in both], "weights": [w for _, w in both]})

    @F.pandas_udf(ArrayType(DoubleType()))
    def picked(values: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series([quantiles_of(v, w, shares) for v, w in zip(values, weights)])

    rows = df.select(*keys, F.col(value).cast("double").alias(value)).where(F.col(value).isNotNull())
    schema = StructType([*rows.schema.fields[:-1], *_STATE.fields])
    salted = rows.mapInPandas(partial, schema).withColumn("_salt", F.spark_partition_id() % SALTS)
    once = (spread(salted, partitions, *keys, "_salt").groupBy(*keys, "_salt")
            .agg(F.collect_list("values").alias("values"), F.collect_list("weights").alias("weights"))
            .select(*keys, merged("values", "weights").alias("s")).select(*keys, "s.*"))
    return (spread(once, partitions, *keys).groupBy(*keys).agg(F.collect_list("values").alias("values"), F.collect_list("weights").alias("weights"))
            .select(*keys, merged("values", "weights").alias("s"))
            .select(*keys, F.aggregate("s.weights", F.lit(0).cast("long"), lambda a, w: a + w).alias("n"),
                    picked("s.values", "s.weights").alias("quantiles")))

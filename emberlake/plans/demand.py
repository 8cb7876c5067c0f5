"""Forecasts fitted to each station's whole series of daily trips."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.columns import utc_date
from emberlake.sources.tables import read_table
from emberlake.sources.trips import parse_us_time

# Gets the days of the series with their trips, and the days to forecast; returns a value for each of these.
Forecaster = Callable[[pd.DatetimeIndex, np.ndarray, pd.DatetimeIndex], np.ndarray]


def weekday_trend(days: pd.DatetimeIndex, trips: np.ndarray, ahead: pd.DatetimeIndex) -> np.ndarray:
    """Least squares with one level per weekday and a straight trend over the days."""
    def features(dates):
        weekdays = np.asarray(dates.dayofweek)[:, None] == np.arange(7)
        return np.column_stack([weekdays.astype(float), np.asarray((dates - days[0]).days) / len(days)])

    levels, *_ = np.linalg.lstsq(features(days), trips, rcond=None)
    return features(ahead) @ levels


def station_demand_forecast(spark: SparkSession, data_dir: str, days: int = 7, forecaster: Forecaster = weekday_trend) -> DataFrame:
    """Trips expected to start at each station on each of the ``days`` days after the last one known.

    Trips are counted per station and day first, so ``forecaster`` gets one row per day, however busy the
    station. Days without a trip count as 0, from the first to the last day of the whole table.
    """
    trips = read_table(spark, data_dir, "bike_trips").select("trip_id", "start_terminal", "start_date").distinct()
    daily = (trips.select(F.col("start_terminal").alias("terminal"), utc_date(parse_us_time("start_date")).alias("day"))
             .where(F.col("day").isNotNull()).groupBy("terminal", "day").agg(F.count(F.lit(1)).alias("trips")).checkpoint())
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        known = pd.date_range(first, last)
        ahead = pd.date_range(known[-1] + pd.Timedelta(days=1), periods=days)
        counts = pd.Series(series["trips"].to_numpy(), pd.DatetimeIndex(series["day"])).reindex(known, fill_value=0)
        return pd.DataFrame({"terminal": pd.Series([series["terminal"].iloc[0]] * days, dtype="Int32"), "day": ahead.date,
                             "forecast": forecaster(known, counts.to_numpy(dtype=float), ahead)})

    return daily.groupBy("terminal").applyInPandas(forecast, "terminal int, day date, forecast double")

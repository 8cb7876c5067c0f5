"""Where the bikes of the bike-share are: balances of stations, and moves between trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.sources.tables import read_table
from emberlake.sources.trips import parse_us_time


def station_bike_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per terminal and hour, and all arrivals less departures so far.

    Trips are counted per terminal and hour first, so the running sum of even the busiest
    terminal passes over one row per hour.
    """
    trips = (read_table(spark, data_dir, "bike_trips")
             .select("trip_id", "start_date", "start_terminal", "end_date", "end_terminal").distinct())
    ends = trips.select(F.explode(F.array(
        F.struct(F.col("start_terminal").alias("terminal"), parse_us_time("start_date").alias("at"), F.lit(1).alias("out")),
        F.struct(F.col("end_terminal").alias("terminal"), parse_us_time("end_date").alias("at"), F.lit(0).alias("out")))).alias("e"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600)
    hours = (ends.select("e.*").where("at is not null").groupBy("terminal", hour.alias("hour"))
             .agg(F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals")))
    so_far = Window.partitionBy("terminal").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


_DUCK_TRIPS = """
t AS (SELECT DISTINCT trip_id, bike_no, start_terminal, end_terminal,
             try_strptime(trim(start_date) || ' +0000', '%-m/%-d/%Y %-H:%M %z') AS start_ts,
             try_strptime(trim(end_date) || ' +0000', '%-m/%-d/%Y %-H:%M %z') AS end_ts FROM bike_trips)
"""

STATION_BIKE_BALANCE_SQL = f"""
WITH {_DUCK_TRIPS},
e AS (SELECT start_terminal AS terminal, date_trunc('hour', start_ts) AS hour, 1 AS d, 0 AS a FROM t WHERE start_ts IS NOT NULL
      UNION ALL SELECT end_terminal, date_trunc('hour', end_ts), 0, 1 FROM t WHERE end_ts IS NOT NULL),
h AS (SELECT terminal, hour, sum(d) AS d, sum(a) AS a FROM e GROUP BY 1, 2)
SELECT terminal, hour, d, a, sum(a - d) OVER (PARTITION BY terminal ORDER BY hour) FROM h
"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that start at another terminal than the one where the bike's last trip ended.

    Trips are compared within a bike's month; the first trip of a month is compared with the last
    one of the bike's months before, from a table with one row per bike and month. So trips under
    one bike number, however many, spread over tasks.
    """
    trips = (read_table(spark, data_dir, "bike_trips")
             .select("trip_id", "bike_no", "start_date", "start_terminal", "end_date", "end_terminal").distinct()
             .select("trip_id", "bike_no", "start_terminal", parse_us_time("start_date").alias("taken_at"),
                     F.struct(parse_us_time("start_date").alias("taken_at"), "trip_id", "end_terminal",
                              parse_us_time("end_date").alias("parked_at")).alias("trip"))
             .where("taken_at is not null").withColumn("month", F.trunc("taken_at", "month"))
             .repartition("bike_no", "month"))
    months = trips.groupBy("bike_no", "month").agg(F.max("trip").alias("last"))
    earlier = (months.withColumn("earlier", F.lag("last").over(Window.partitionBy("bike_no").orderBy("month")))
               .select("bike_no", "month", "earlier"))
    order = Window.partitionBy("bike_no", "month").orderBy("taken_at", "trip_id")
    return (trips.withColumn("before", F.lag("trip").over(order)).join(earlier, ["bike_no", "month"])
            .withColumn("before", F.coalesce("before", "earlier"))
            .where(F.col("before.end_terminal") != F.col("start_terminal"))
            .select("trip_id", "bike_no", F.col("before.trip_id").alias("previous_trip_id"),
                    F.col("before.end_terminal").alias("from_terminal"), F.col("start_terminal").alias("to_terminal"),
                    F.col("before.parked_at").alias("parked_at"), "taken_at"))


BIKE_RELOCATIONS_SQL = f"""
WITH {_DUCK_TRIPS},
p AS (SELECT *, lag(trip_id) OVER w AS previous, lag(end_terminal) OVER w AS come, lag(end_ts) OVER w AS parked
      FROM t WHERE start_ts IS NOT NULL WINDOW w AS (PARTITION BY bike_no ORDER BY start_ts, trip_id))
SELECT trip_id, bike_no, previous, come, start_terminal, parked, start_ts FROM p WHERE come <> start_terminal
"""

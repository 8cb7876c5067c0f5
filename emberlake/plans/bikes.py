"""Bike-share jobs: trip typing, durations, distances, the station route graph and
location clustering.

The station table has a fixed size, so joins to it are broadcast after a size check;
the trips table grows and is only ever aggregated or streamed past it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.columns import haversine_miles
from emberlake.operators import graph
from emberlake.operators.frames import broadcast_if_small, top_k
from emberlake.operators.kmeans import assign, lloyd, weighted_points
from emberlake.session import publish
from emberlake.sources.tables import read_table
from emberlake.sources.trips import parse_us_date, typed_trips


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_trips(read_table(spark, data_dir, "bike_trips"))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_stations").withColumn(
        "installed", parse_us_date("installation"))


def trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips with start and end station names (null for unknown terminals)."""
    names = broadcast_if_small(stations(spark, data_dir).select("station_id", "name"))
    t = trips(spark, data_dir)
    return (t.join(names.select(F.col("station_id").alias("start_terminal"), F.col("name").alias("start_name")),
                   "start_terminal", "left")
            .join(names.select(F.col("station_id").alias("end_terminal"), F.col("name").alias("end_name")),
                  "end_terminal", "left")
            .select("trip_id", "duration", "start_ts", "end_ts", "start_terminal", "end_terminal",
                    "bike_no", "subscriber_type", "zip_code", "start_name", "end_name"))


TRIP_INGEST_SQL = """
SELECT DISTINCT t.trip_id, t.duration,
       strptime(t.start_date || ' +0000', '%-m/%-d/%Y %-H:%M %z') AS start_ts,
       strptime(t.end_date || ' +0000', '%-m/%-d/%Y %-H:%M %z') AS end_ts,
       t.start_terminal, t.end_terminal, t.bike_no, t.subscriber_type,
       CASE WHEN regexp_full_match(trim(t.zip_code), '[0-9]{5}') THEN trim(t.zip_code) END AS zip_code,
       s.name AS start_name, e.name AS end_name
FROM bike_trips t LEFT JOIN bike_stations s ON s.station_id = t.start_terminal
LEFT JOIN bike_stations e ON e.station_id = t.end_terminal
"""


def avg_duration_by_start_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and integer mean duration per start terminal."""
    return (trips(spark, data_dir).groupBy("start_terminal")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("_s"))
            .select("start_terminal", "trips", F.floor(F.col("_s") / F.col("trips")).cast("bigint").alias("avg_duration")))


AVG_DURATION_BY_START_TERMINAL_SQL = """
SELECT start_terminal, count(*) AS trips, CAST(floor(sum(duration) / count(*)) AS BIGINT) AS avg_duration
FROM (SELECT DISTINCT * FROM bike_trips) GROUP BY 1
"""


def first_trip_per_start_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest trip of each start terminal (lower id on equal times), by aggregation."""
    t = trips(spark, data_dir).where(F.col("start_ts").isNotNull())
    first = t.groupBy("start_terminal").agg(
        F.min(F.struct("start_ts", "trip_id", "duration", "end_terminal", "bike_no")).alias("f"))
    return first.select("start_terminal", "f.trip_id", "f.start_ts", "f.duration", "f.end_terminal", "f.bike_no")


FIRST_TRIP_PER_START_TERMINAL_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_terminal, duration, end_terminal, bike_no,
                  strptime(start_date || ' +0000', '%-m/%-d/%Y %-H:%M %z') AS start_ts FROM bike_trips)
SELECT start_terminal, trip_id, start_ts, duration, end_terminal, bike_no FROM (
  SELECT *, row_number() OVER (PARTITION BY start_terminal ORDER BY start_ts, trip_id) AS r
  FROM t WHERE start_ts IS NOT NULL) WHERE r = 1
"""


def trip_distances(spark: SparkSession, data_dir: str, radius=None) -> DataFrame:
    """Haversine miles between each trip's start and end station (unknown stations drop)."""
    s = broadcast_if_small(stations(spark, data_dir).select("station_id", "lat", "long"))
    a = s.select(F.col("station_id").alias("start_terminal"), F.col("lat").alias("lat1"), F.col("long").alias("lon1"))
    b = s.select(F.col("station_id").alias("end_terminal"), F.col("lat").alias("lat2"), F.col("long").alias("lon2"))
    t = trips(spark, data_dir).select("trip_id", "start_terminal", "end_terminal")
    return (t.join(a, "start_terminal").join(b, "end_terminal")
            .select("trip_id", "start_terminal", "end_terminal",
                    haversine_miles("lat1", "lon1", "lat2", "lon2", radius).alias("distance_miles")))


TRIP_DISTANCES_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_terminal, end_terminal FROM bike_trips),
x AS (SELECT t.*, radians(a.lat) AS p1, radians(b.lat) AS p2, radians(b.long) - radians(a.long) AS dl
      FROM t JOIN bike_stations a ON a.station_id = t.start_terminal
      JOIN bike_stations b ON b.station_id = t.end_terminal)
SELECT trip_id, start_terminal, end_terminal,
       (3963 - 13 * sin(p1)) * 2 * atan2(sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)),
                                          sqrt(1 - (pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)))) AS distance_miles
FROM x
"""


def route_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges): stations plus unknown terminals named 'unknown'; one edge per trip."""
    t = trips(spark, data_dir)
    edges = t.select(F.col("start_terminal").alias("src"), F.col("end_terminal").alias("dst"),
                     "trip_id", "duration", "start_ts")
    v = stations(spark, data_dir).select(F.col("station_id").alias("id"), "name", "landmark")
    return graph.complete_vertices(v, edges, {"name": "unknown", "landmark": None}), edges


def graph_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex and edge counts of a graph, as rows of ``part, count``."""
    return (vertices.agg(F.count(F.lit(1)).alias("count")).select(F.lit("vertices").alias("part"), "count")
            .union(edges.agg(F.count(F.lit(1))).select(F.lit("edges"), "*")))


def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every vertex with an edge, with its name.

    View: ``route_graph_counts``, the numbers of vertices and edges.
    """
    v, e = route_graph(spark, data_dir)
    publish(graph_counts(v, e), "route_graph_counts")
    d = graph.degrees(e)
    return (d.join(broadcast_if_small(v.select("id", "name")), "id")
            .select(F.col("id").cast("int").alias("station_id"), "name", "in_degree", "out_degree", "degree"))


STATION_DEGREES_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst FROM bike_trips),
m AS (SELECT src AS id, 0 AS i, 1 AS o FROM t UNION ALL SELECT dst, 1, 0 FROM t)
SELECT id AS station_id, coalesce(s.name, 'unknown') AS name, sum(i) AS in_degree, sum(o) AS out_degree,
       sum(i) + sum(o) AS degree
FROM m LEFT JOIN bike_stations s ON s.station_id = m.id GROUP BY 1, 2
"""


def route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes with both station names, trip count and summed duration."""
    v, e = route_graph(spark, data_dir)
    merged = graph.group_edges(e, F.count(F.lit(1)).alias("trips"),
                               F.sum("duration").cast("bigint").alias("total_duration"))
    return (graph.triplets(v, merged, ["name"])
            .select("src", "dst", F.col("src_name"), F.col("dst_name"), "trips", "total_duration")
            .orderBy(F.col("trips").desc(), "src", "dst"))


ROUTE_TRIPLETS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst, duration FROM bike_trips)
SELECT src, dst, coalesce(a.name, 'unknown') AS src_name, coalesce(b.name, 'unknown') AS dst_name,
       count(*) AS trips, sum(duration) AS total_duration
FROM t LEFT JOIN bike_stations a ON a.station_id = src LEFT JOIN bike_stations b ON b.station_id = dst
GROUP BY 1, 2, 3, 4
"""


def landmark_subgraph(spark: SparkSession, data_dir: str, landmark: str = "Harrowgate") -> DataFrame:
    """Trips with both ends at stations of ``landmark``.

    View: ``landmark_graph_counts``, the numbers of vertices and edges kept.
    """
    v, e = route_graph(spark, data_dir)
    inside, kept = graph.subgraph(v, e, vertex_pred=F.col("landmark") == F.lit(landmark))
    publish(graph_counts(inside, kept), "landmark_graph_counts")
    return kept.select("trip_id", "src", "dst", "duration")


LANDMARK_SUBGRAPH_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst, duration FROM bike_trips),
k AS (SELECT station_id FROM bike_stations WHERE landmark = 'Harrowgate')
SELECT * FROM t WHERE src IN (SELECT station_id FROM k) AND dst IN (SELECT station_id FROM k)
"""


def routes_in_both_years(spark: SparkSession, data_dir: str, first_year: int = 2023,
                         second_year: int = 2024) -> DataFrame:
    """Routes of the first year's graph that also occur in the second year's graph."""
    _, e = route_graph(spark, data_dir)
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("start_ts") / 86400).cast("int")))
    e = e.withColumn("_y", year)
    first = e.where(F.col("_y") == first_year)
    second = e.where(F.col("_y") == second_year)
    return (graph.mask(first, second).groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias(f"trips_{first_year}")))


ROUTES_IN_BOTH_YEARS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst,
                  year(strptime(start_date || ' +0000', '%-m/%-d/%Y %-H:%M %z')) AS y FROM bike_trips)
SELECT src, dst, count(*) AS trips_2023 FROM t
WHERE y = 2023 AND (src, dst) IN (SELECT (src, dst) FROM t WHERE y = 2024) GROUP BY 1, 2
"""


def station_neighbor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex: trips sent and received, longest incoming trip, distinct neighbours.

    Each edge sends one message to each end; the messages are combined per vertex.
    """
    _, e = route_graph(spark, data_dir)
    msgs = (e.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                     F.lit(None).cast("int").alias("d"), F.col("dst").alias("n"))
            .unionByName(e.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                                  F.col("duration").alias("d"), F.col("src").alias("n"))))
    return (msgs.groupBy(F.col("id").alias("station_id"))
            .agg(F.sum("o").cast("bigint").alias("trips_out"), F.sum("i").cast("bigint").alias("trips_in"),
                 F.max("d").alias("max_duration_in"),
                 F.count_distinct(F.when(F.col("n") != F.col("id"), F.col("n"))).alias("neighbours")))


STATION_NEIGHBOR_STATS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst, duration FROM bike_trips),
m AS (SELECT src AS id, 1 AS o, 0 AS i, NULL::INT AS d, dst AS n FROM t
      UNION ALL SELECT dst, 0, 1, duration, src FROM t)
SELECT id AS station_id, sum(o) AS trips_out, sum(i) AS trips_in, max(d) AS max_duration_in,
       count(DISTINCT CASE WHEN n <> id THEN n END) AS neighbours FROM m GROUP BY 1
"""


def named_route_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes keyed by station ids looked up from the trips' station names (exact match).

    View: ``unnamed_trips``, how many trips name an unknown station and are left out.
    """
    publish(trips_with_unknown_names(spark, data_dir), "unnamed_trips")
    t = trips(spark, data_dir)
    ids = broadcast_if_small(stations(spark, data_dir).select("name", "station_id"))
    a = ids.select(F.col("name").alias("start_station"), F.col("station_id").alias("src"))
    b = ids.select(F.col("name").alias("end_station"), F.col("station_id").alias("dst"))
    return (t.join(a, "start_station").join(b, "end_station")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips")))


NAMED_ROUTE_GRAPH_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT a.station_id AS src, b.station_id AS dst, count(*) AS trips
FROM t JOIN bike_stations a ON a.name = t.start_station JOIN bike_stations b ON b.name = t.end_station
GROUP BY 1, 2
"""


def trips_with_unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trips``: number of trips whose start or end station name is not a known station."""
    names = broadcast_if_small(stations(spark, data_dir).select("name").distinct())
    a = names.select(F.col("name").alias("start_station"), F.lit(True).alias("start_known"))
    b = names.select(F.col("name").alias("end_station"), F.lit(True).alias("end_known"))
    return (trips(spark, data_dir).join(a, "start_station", "left").join(b, "end_station", "left")
            .agg(F.count_if(F.expr("start_known is null or end_known is null")).alias("trips")))


def nearby_station_pairs(spark: SparkSession, data_dir: str, max_miles: float = 1.0) -> DataFrame:
    """Ordered pairs of distinct stations within ``max_miles``, found by a grid join.

    Stations are placed in latitude/longitude cells at least ``max_miles`` wide; each
    station is compared only with stations in its own and the eight neighbouring cells,
    an equi-join on the cell key instead of a product of all pairs.
    """
    s = stations(spark, data_dir).select("station_id", "lat", "long")
    max_abs_lat = s.agg(F.max(F.abs("lat"))).collect()[0][0]
    if max_abs_lat is None:
        return spark.createDataFrame([], "station_a int, station_b int, distance_miles double")
    min_radius = 3950.0
    dlat = math.degrees(max_miles / min_radius)
    cos_min = math.cos(math.radians(min(90.0, max_abs_lat + dlat)))
    ratio = math.sin(max_miles / (2 * min_radius)) / cos_min if cos_min > 1e-9 else 2.0
    dlon = 360.0 if ratio >= 1 else math.degrees(2 * math.asin(ratio))
    cells = s.withColumn("_ci", F.floor(F.col("lat") / dlat)).withColumn("_cj", F.floor(F.col("long") / dlon))
    offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probes = (cells.select(F.col("station_id").alias("station_a"), F.col("lat").alias("lat1"),
                           F.col("long").alias("lon1"), "_ci", "_cj", F.explode(offsets).alias("o"))
              .select("station_a", "lat1", "lon1", (F.col("_ci") + F.col("o.di")).alias("_ci"),
                      (F.col("_cj") + F.col("o.dj")).alias("_cj")))
    targets = cells.select(F.col("station_id").alias("station_b"), F.col("lat").alias("lat2"),
                           F.col("long").alias("lon2"), "_ci", "_cj")
    pairs = (probes.join(targets, ["_ci", "_cj"]).where(F.col("station_a") != F.col("station_b"))
             .withColumn("distance_miles", haversine_miles("lat1", "lon1", "lat2", "lon2")))
    return pairs.where(F.col("distance_miles") <= max_miles).select("station_a", "station_b", "distance_miles")


def station_pagerank_fixed(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Ten rounds of un-normalised PageRank over distinct station-to-station links."""
    links = trips(spark, data_dir).select(F.col("start_terminal").alias("src"),
                                          F.col("end_terminal").alias("dst"))
    ranks = graph.pagerank_fixed_rounds(spark, links, rounds)
    return ranks.select(F.col("id").cast("int").alias("station_id"), "rank")


def station_pagerank_converged(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """PageRank of every route-graph vertex to convergence, with station names.

    View: ``top_stations``, the ten of highest rank.
    """
    v, e = route_graph(spark, data_dir)
    ranks, _ = graph.pagerank_converged(spark, v.select("id"), e.select("src", "dst"), tol)
    names = stations(spark, data_dir).select(F.col("station_id").alias("id"), "name")
    out = (ranks.join(broadcast_if_small(names), "id", "left")
           .select(F.col("id").cast("int").alias("station_id"), "name", "rank"))
    publish(top_k(out, 10, [F.col("rank").desc(), F.col("station_id")]), "top_stations")
    return out


def _seed_points(points: DataFrame, coords: list[str], k: int, seed: int) -> list[list[float]]:
    """``k`` distinct points chosen by a seeded hash of their coordinates."""
    pick = (points.select(*coords).distinct()
            .orderBy(F.xxhash64(F.lit(seed), *coords), *coords).limit(k).collect())
    return [[float(r[c]) for c in coords] for r in pick]


def _cluster_table(spark, weighted: DataFrame, coords, centres) -> DataFrame:
    members = (assign(weighted, coords, centres).groupBy("cluster")
               .agg(F.sum("_w").alias("points")))
    rows = [(i, c[0], c[1]) for i, c in enumerate(centres)]
    cdf = spark.createDataFrame(rows, "cluster int, lat double, long double")
    return (cdf.join(members, "cluster", "left")
            .select("cluster", "lat", "long", F.coalesce("points", F.lit(0)).alias("points")))


def station_kmeans(spark: SparkSession, data_dir: str, k: int = 5, tol: float = 0.1,
                   seed: int = 42) -> DataFrame:
    """``k`` centres of trip start locations by Lloyd rounds from sampled start points."""
    s = broadcast_if_small(stations(spark, data_dir).select(
        F.col("station_id").alias("start_terminal"), "lat", "long"))
    pts = (trips(spark, data_dir).select("start_terminal").join(s, "start_terminal")
           .where(~((F.col("lat") == 0) & (F.col("long") == 0))))
    coords = ["lat", "long"]
    weighted = weighted_points(pts, coords)
    init = _seed_points(weighted, coords, k, seed)
    centres, _, _ = lloyd(weighted, coords, init, None, tol)
    return _cluster_table(spark, weighted, coords, centres)


def geofenced_trip_clusters(spark: SparkSession, data_dir: str, k: int = 3,
                            lat_range=(45.95, 46.40), long_range=(7.20, 7.60),
                            max_rounds: int = 10, seed: int = 42) -> DataFrame:
    """``k`` clusters of trip end locations strictly inside a bounding box."""
    s = broadcast_if_small(stations(spark, data_dir).select(
        F.col("station_id").alias("end_terminal"), "lat", "long"))
    pts = (trips(spark, data_dir).select("end_terminal").join(s, "end_terminal")
           .where((F.col("lat") > lat_range[0]) & (F.col("lat") < lat_range[1])
                  & (F.col("long") > long_range[0]) & (F.col("long") < long_range[1])))
    coords = ["lat", "long"]
    weighted = weighted_points(pts, coords)
    init = _seed_points(weighted, coords, k, seed)
    if not init:
        return spark.createDataFrame([], "cluster int, lat double, long double, points bigint")
    centres, _, _ = lloyd(weighted, coords, init, max_rounds, 0.0)
    return _cluster_table(spark, weighted, coords, centres)

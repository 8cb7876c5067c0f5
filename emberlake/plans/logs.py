"""Web access log analytics.

Every job first drops lines shipped twice (same file and line number). Jobs that need
typed requests use the shared parser in ``emberlake.sources.access_log``; the
per-user counts split the raw line on single spaces, as the log format allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.functions.columns import is_integer_text
from emberlake.operators.frames import number_within_key, top_k
from emberlake.plans.store import orders
from emberlake.sources.access_log import ip_field, parse_lines, space_fields, user_field
from emberlake.sources.tables import read_table


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log with lines shipped twice kept once."""
    return read_table(spark, data_dir, "access_log").distinct()


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed request rows (unparsable lines left out)."""
    good, _ = parse_lines(log_lines(spark, data_dir))
    return good.drop("line")


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows: file_name, line_no and the nine request fields."""
    return requests(spark, data_dir).select(
        "file_name", "line_no", "ip", "identd", "user_id", "request_time", "method", "endpoint",
        "protocol", "status", "bytes")


def user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id (long) and ip of lines whose third space-separated field is an integer."""
    ls = log_lines(spark, data_dir)
    u = user_field()
    return (ls.where((F.size(space_fields()) >= 3) & is_integer_text(u))
            .select(u.try_cast("bigint").alias("user_id"), ip_field().alias("ip")))


def jpg_request_count(spark: SparkSession, data_dir: str,
                      substrings: Sequence[str] = (".jpg",)) -> DataFrame:
    """Lines (parsed or not) containing every one of ``substrings``."""
    cond = F.lit(True)
    for s in substrings:
        cond = cond & F.col("line").contains(s)
    return log_lines(spark, data_dir).agg(F.count_if(cond).alias("line_count"))


JPG_REQUEST_COUNT_SQL = """
SELECT count(*) AS line_count FROM (SELECT DISTINCT file_name, line_no, line FROM access_log)
WHERE contains(line, '.jpg')
"""

_DUCK_USER_LINES = """
u AS (SELECT split_part(line, ' ', 1) AS ip, split_part(line, ' ', 3) AS usr
      FROM (SELECT DISTINCT file_name, line_no, line FROM access_log)
      WHERE len(string_split(line, ' ')) >= 3 AND regexp_full_match(split_part(line, ' ', 3), '-?[0-9]+'))
"""


def request_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per user, then the number of users with each request count."""
    per_user = user_lines(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    return per_user.groupBy("requests").agg(F.count(F.lit(1)).alias("user_count"))


REQUEST_FREQUENCY_SQL = f"""
WITH {_DUCK_USER_LINES},
p AS (SELECT CAST(usr AS BIGINT) AS user_id, count(*) AS requests FROM u GROUP BY 1)
SELECT requests, count(*) AS user_count FROM p GROUP BY 1
"""


def user_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the sorted distinct IPs it came from and its number of lines."""
    return (user_lines(spark, data_dir).groupBy("user_id")
            .agg(F.sort_array(F.collect_set("ip")).alias("ips"),
                 F.count(F.lit(1)).alias("request_count")))


USER_IPS_SQL = f"""
WITH {_DUCK_USER_LINES}
SELECT CAST(usr AS BIGINT) AS user_id, list_sort(list_distinct(list(ip))) AS ips, count(*) AS request_count
FROM u GROUP BY 1
"""


def account_hits(spark: SparkSession, data_dir: str, min_hits: int = 1) -> DataFrame:
    """Lines per customer account with the holder's name, keeping at least ``min_hits``."""
    hits = (user_lines(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
            .where(F.col("hits") >= min_hits))
    customers = read_table(spark, data_dir, "customers").select(
        "customer_id", "customer_fname", "customer_lname")
    return (customers.join(hits, customers.customer_id == hits.user_id)
            .select("customer_id", "customer_fname", "customer_lname", "hits"))


ACCOUNT_HITS_SQL = f"""
WITH {_DUCK_USER_LINES}
SELECT c.customer_id, c.customer_fname, c.customer_lname, count(*) AS hits
FROM u JOIN customers c ON c.customer_id = CAST(u.usr AS BIGINT) GROUP BY 1, 2, 3
"""


def log_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, empty lines, characters, first line and last line number."""
    return (log_lines(spark, data_dir).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.char_length("line") == 0).alias("empty_lines"),
                 F.sum(F.char_length("line")).cast("bigint").alias("char_count"),
                 F.min_by("line", "line_no").alias("first_line"),
                 F.max("line_no").alias("max_line_no")))


LOG_FILE_PROFILE_SQL = """
SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE length(line) = 0) AS empty_lines,
       sum(length(line)) AS char_count, arg_min(line, line_no) AS first_line, max(line_no) AS max_line_no
FROM (SELECT DISTINCT file_name, line_no, line FROM access_log) GROUP BY 1
"""


def top_requested_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints; equal counts go to the larger endpoint text."""
    counts = requests(spark, data_dir).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, k, [F.col("requests").desc(), F.col("endpoint").desc()])


def approx_daily_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client IPs per UTC day (HyperLogLog++ sketches merged per day)."""
    r = requests(spark, data_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("request_time") / 86400).cast("int"))
    return r.groupBy(day.alias("day")).agg(F.approx_count_distinct("ip", rsd).alias("visitors"))


def frequent_client_ips(spark: SparkSession, data_dir: str, support: float = 0.05) -> DataFrame:
    """IPs sending at least ``support`` of all parsed requests, with exact counts.

    A one-pass frequent-items sketch proposes at most about 1/support candidates (it may
    propose false positives but never misses a frequent IP); only those are then counted
    exactly, so no shuffle of every distinct IP is needed.
    """
    r = requests(spark, data_dir).select("ip")
    total = r.count()
    candidates = list(r.freqItems(["ip"], support).collect()[0][0]) if total else []
    return (r.where(F.col("ip").isin(candidates))
            .groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
            .withColumn("share", F.col("requests") / F.lit(float(max(total, 1))))
            .where(F.col("requests") >= F.lit(support * total)))


def logged_in_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests whose user is an integer: user_id (long) plus request fields."""
    r = requests(spark, data_dir).where(F.col("user_id").rlike(r"^-?[0-9]+$"))
    return r.withColumn("user_id", F.col("user_id").try_cast("bigint"))


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions of each logged-in user, split where requests are more than the gap apart.

    Gaps are found inside (user, hour) slices; the first request of a slice compares
    with the last request of the user's previous active hour, taken from a small
    per-slice summary. Session numbers are per-slice running counts plus the counts of
    earlier slices. A user with a large share of all requests is thus spread over as
    many tasks as it has active hours.
    """
    gap = gap_minutes * 60.0
    r = (logged_in_requests(spark, data_dir)
         .select("user_id", "request_time", "file_name", "line_no", "endpoint")
         .withColumn("_t", F.unix_micros("request_time"))
         .withColumn("_slice", F.floor(F.col("_t") / F.lit(3_600_000_000))))
    order = ["_t", "file_name", "line_no"]
    w = Window.partitionBy("user_id", "_slice").orderBy(*order)
    r = r.withColumn("_prev", F.lag("_t").over(w))
    slices = r.groupBy("user_id", "_slice").agg(F.max("_t").alias("_last"))
    ws = Window.partitionBy("user_id").orderBy("_slice")
    slices = slices.withColumn("_before", F.lag("_last").over(ws)).drop("_last")
    r = (r.join(slices, ["user_id", "_slice"])
         .withColumn("_prev", F.coalesce("_prev", "_before"))
         .withColumn("_new", (F.col("_prev").isNull()
                              | ((F.col("_t") - F.col("_prev")) > F.lit(gap * 1e6))).cast("int")))
    numbered = (r.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .drop("_prev", "_before"))
    starts = numbered.groupBy("user_id", "_slice").agg(F.sum("_new").alias("_n"))
    starts = starts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sessions = (numbered.join(starts.drop("_n"), ["user_id", "_slice"])
                .withColumn("session_no", (F.col("_offset") + F.col("_local")).cast("int")))
    return (sessions.groupBy("user_id", "session_no")
            .agg(F.min("request_time").alias("start_time"), F.max("request_time").alias("end_time"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("endpoint").alias("distinct_paths")))


def customer_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and logged-in requests of each customer in one numbered time line."""
    o = orders(spark, data_dir).select(
        F.col("order_customer_id").alias("customer_id"), F.col("order_date").alias("event_time"),
        F.lit("order").alias("kind"), F.col("order_status").alias("detail"))
    r = logged_in_requests(spark, data_dir).select(
        F.col("user_id").alias("customer_id"), F.col("request_time").alias("event_time"),
        F.lit("request").alias("kind"), F.col("endpoint").alias("detail"))
    events = o.unionByName(r)
    day = F.floor(F.unix_seconds("event_time") / 86400)
    return number_within_key(events, "customer_id", ["event_time", "kind", "detail"], day, "seq")


# Reference SQL (DuckDB) for the parsed-request jobs.
_DUCK_REQUESTS = r"""
raw AS (SELECT DISTINCT file_name, line_no, line FROM access_log),
m AS (SELECT file_name, line_no, regexp_extract(line,
        '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
        ['ip', 'identd', 'user_id', 't', 'method', 'endpoint', 'protocol', 'status', 'bytes']) AS g
      FROM raw),
r AS (SELECT file_name, line_no, g.ip, g.identd, g.user_id,
             strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS request_time, g.method, g.endpoint, g.protocol,
             CAST(g.status AS INT) AS status, CAST(g.bytes AS BIGINT) AS bytes
      FROM m WHERE g.ip <> '')
"""

ACCESS_LOG_INGEST_SQL = f"WITH {_DUCK_REQUESTS} SELECT * FROM r"

TOP_REQUESTED_PATHS_SQL = f"""
WITH {_DUCK_REQUESTS}
SELECT endpoint, count(*) AS requests FROM r GROUP BY 1 ORDER BY requests DESC, endpoint DESC LIMIT 10
"""

FREQUENT_CLIENT_IPS_SQL = f"""
WITH {_DUCK_REQUESTS},
c AS (SELECT ip, count(*) AS requests FROM r GROUP BY 1)
SELECT ip, requests, requests / (SELECT count(*) FROM r) AS share FROM c
WHERE requests >= 0.05 * (SELECT count(*) FROM r)
"""

USER_SESSIONS_SQL = f"""
WITH {_DUCK_REQUESTS},
u AS (SELECT CAST(user_id AS BIGINT) AS user_id, request_time, endpoint, file_name, line_no FROM r
      WHERE regexp_full_match(user_id, '-?[0-9]+')),
g AS (SELECT *, CASE WHEN lag(request_time) OVER w IS NULL
                       OR epoch(request_time) - epoch(lag(request_time) OVER w) > 1800 THEN 1 ELSE 0 END AS new
      FROM u WINDOW w AS (PARTITION BY user_id ORDER BY request_time, file_name, line_no)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY request_time, file_name, line_no
                               ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT user_id, CAST(session_no AS INT) AS session_no, min(request_time) AS start_time,
       max(request_time) AS end_time, count(*) AS requests, count(DISTINCT endpoint) AS distinct_paths
FROM s GROUP BY 1, 2
"""

CUSTOMER_ACTIVITY_TIMELINE_SQL = f"""
WITH {_DUCK_REQUESTS},
o AS (SELECT DISTINCT order_id, order_customer_id, order_date, upper(trim(order_status)) AS st FROM shop_orders),
e AS (SELECT order_customer_id AS customer_id, order_date AS event_time, 'order' AS kind, st AS detail FROM o
      UNION ALL
      SELECT CAST(user_id AS BIGINT), request_time, 'request', endpoint FROM r
      WHERE regexp_full_match(user_id, '-?[0-9]+'))
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time, kind, detail NULLS FIRST) AS seq FROM e
"""

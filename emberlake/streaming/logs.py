"""Structured Streaming jobs over the web access log.

Each job reads its input as a file stream, keeps progress in a checkpoint folder and
writes micro-batches to files keyed by batch id, so a stopped job resumes from its
checkpoint without losing or repeating output. Windowed counts use event time with a
24-hour watermark, which bounds the state; they run in update mode so the last windows
are not withheld when a finite input ends. Each job returns its final result, read
back from the sink files, as a batch DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.operators.frames import partitions_for, spread
from emberlake.session import publish, work_dir
from emberlake.sources.access_log import parse_lines, space_fields, user_field
from emberlake.sources.tables import SCHEMAS

LATENESS = "24 hours"
KEPT_ROWS_PER_TASK = 100_000
# State on local disk: repeats are told by every line's place, which would fill the executors' memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def log_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The access log as a stream of new Parquet files arriving in folder ``path``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch.
    """
    return (spark.readStream.schema(SCHEMAS["access_log"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def parsed_stream(lines: DataFrame) -> DataFrame:
    """Parsed requests with an event-time watermark and lines shipped twice dropped."""
    good, _ = parse_lines(lines)
    return (good.withWatermark("request_time", LATENESS)
            .dropDuplicatesWithinWatermark(["file_name", "line_no"]))


def run_to_end(query_writer, timeout_s: float | None = None, spark: SparkSession | None = None,
               files_per_batch: int = 1) -> None:
    """Start a stream writer with an available-now trigger and wait until input is consumed.

    With ``spark``, a new stream keeps its state on disk and deals it over as many partitions as a
    batch has files, if the session's number is smaller. So the memory of a task depends on the size
    of a file and not on that of a batch or of the log. A resumed stream keeps what it began with.
    """
    settings = {}
    if spark is not None:
        partitions = "spark.sql.shuffle.partitions"
        settings = {**STATE_STORE, partitions: str(max(int(spark.conf.get(partitions)), files_per_batch))}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        q = query_writer.trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def _batch_writer(out_dir: str, fmt: str = "parquet"):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: a batch replayed after a restart overwrites itself.
        (batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .format(fmt).save(f"{out_dir}/batch={batch_id}"))
    return write


def _dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or work_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/out"


def windowed_counts(spark: SparkSession, source: DataFrame, keys: Sequence[str], aggs: Sequence,
                    name: str, state_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Run a keyed aggregation in update mode to the end of input; return final rows.

    Update mode writes the current value of every changed key in each batch; the final
    value of a key is the one from its latest batch.
    """
    checkpoint, out = _dirs(spark, name, state_dir)
    agg = source.groupBy(*keys).agg(*aggs)
    run_to_end(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
               .foreachBatch(_batch_writer(out)), spark=spark, files_per_batch=files_per_batch)
    written = spark.read.parquet(out)
    # One shuffle by the last key serves the window here and later counts by the same key.
    written = spread(written, partitions_for(written, KEPT_ROWS_PER_TASK), keys[-1])
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return (written.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*agg.columns))


def stream_requests_per_ip(spark: SparkSession, source_dir: str, length: str = "1 minute",
                           state_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Requests per client IP in fixed event-time windows."""
    r = parsed_stream(log_stream(spark, source_dir, files_per_batch))
    res = windowed_counts(spark, r.withColumn("w", F.window("request_time", length)), ["w", "ip"],
                          [F.count(F.lit(1)).alias("requests")], "requests-per-ip", state_dir, files_per_batch)
    return res.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ip", "requests")


def stream_sliding_ip_counts(spark: SparkSession, source_dir: str, length: str = "5 minutes",
                             slide: str = "30 seconds", state_dir: str | None = None,
                             files_per_batch: int = 1) -> DataFrame:
    """Requests per IP over sliding event-time windows.

    The stream counts each line once, in the longest fixed windows that the sliding ones are made
    of. The final counts are added up per sliding window, so neither the state nor the files of
    the batches hold a line once for every window that it falls in.
    """
    size, step = (spark.range(1).select(F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"interval {t}"))).first()[0]
                  for t in (length, slide))
    pane = math.gcd(size, step)
    panes = stream_requests_per_ip(spark, source_dir, f"{pane} microseconds", state_dir, files_per_batch)
    at = F.unix_micros("window_start")
    last = at - F.pmod(at, F.lit(step))
    first = last - F.floor((F.lit(size - pane) - (at - last)) / step) * step
    return (panes.where(at - last <= size - pane)
            .select(F.explode(F.sequence(first, last, F.lit(step))).alias("start"), "ip", "requests")
            .groupBy("start", "ip").agg(F.sum("requests").alias("requests"))
            .select(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + size).alias("window_end"), "ip", "requests"))


def stream_top_ips_per_window(spark: SparkSession, source_dir: str, k: int = 5,
                              state_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """The ``k`` busiest IPs of each one-minute window, ranked once input has ended.

    Windows are ranked from the final counts, when every window is closed; the per-window
    limit is applied map-side before the shuffle.
    """
    counts = stream_requests_per_ip(spark, source_dir, state_dir=state_dir, files_per_batch=files_per_batch)
    w = Window.partitionBy("window_start").orderBy(F.col("requests").desc(), F.col("ip").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "ip", "requests"))


def stream_bytes_per_user(spark: SparkSession, source_dir: str, length: str = "10 minutes",
                          state_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Bytes and requests per logged-in user in fixed event-time windows."""
    r = parsed_stream(log_stream(spark, source_dir, files_per_batch)).where(F.col("user_id") != "-")
    res = windowed_counts(spark, r.withColumn("w", F.window("request_time", length)), ["w", "user_id"],
                          [F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")],
                          "bytes-per-user", state_dir, files_per_batch)
    return res.select(F.col("w.start").alias("window_start"), "user_id", "bytes", "requests")


def search_words(endpoint: str = "endpoint"):
    """Lower-cased words of a '/search?q=' query: text up to '&', '+' as space, %XX decoded."""
    q = F.substring_index(F.substr(F.col(endpoint), F.lit(len("/search?q=") + 1)), "&", 1)
    decoded = F.coalesce(F.try_url_decode(q), F.regexp_replace(q, r"\+", " "))
    return F.filter(F.split(F.lower(decoded), r"\s+"), lambda w: w != "")


def stream_search_word_count(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                             files_per_batch: int = 1) -> DataFrame:
    """Search words per hour of request time."""
    r = parsed_stream(log_stream(spark, source_dir, files_per_batch))
    words = (r.where(F.col("endpoint").startswith("/search?q="))
             .select("request_time", F.explode(search_words()).alias("word")))
    res = windowed_counts(spark, words.withColumn("w", F.window("request_time", "1 hour")), ["w", "word"],
                          [F.count(F.lit(1)).alias("count")], "search-words", state_dir, files_per_batch)
    return res.select(F.col("w.start").alias("hour_start"), "word", "count")


def _snapshots(spark: SparkSession, agg: DataFrame, name: str, state_dir: str | None,
               files_per_batch: int = 1) -> DataFrame:
    """Run an all-time aggregation in complete mode; return its rows after each ``batch``."""
    checkpoint, out = _dirs(spark, name, state_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_to_end(agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write),
               spark=spark, files_per_batch=files_per_batch)
    return spark.read.parquet(out)


def _last_snapshot(snapshots: DataFrame) -> DataFrame:
    last = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == last).drop("batch")


def stream_running_user_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                               files_per_batch: int = 1) -> DataFrame:
    """All-time lines per user text. View: ``users_per_batch``, the users known after each batch."""
    ls = log_stream(spark, source_dir, files_per_batch).dropDuplicates(["file_name", "line_no"])
    u = user_field()
    users = ls.where((F.size(space_fields()) >= 3) & (u != "-")).select(u.alias("user_id"))
    agg = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    snapshots = _snapshots(spark, agg, "running-user-counts", state_dir, files_per_batch)
    publish(snapshots.groupBy("batch").agg(F.count(F.lit(1)).alias("users")), "users_per_batch")
    return _last_snapshot(snapshots)


def stream_traffic_per_ip(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                          files_per_batch: int = 1) -> DataFrame:
    """All-time requests and bytes per IP from parsed lines; unparsable lines go to a
    rejects sink of their own."""
    path = source_dir
    checkpoint, out = _dirs(spark, "traffic-per-ip", state_dir)
    _, bad = parse_lines(log_stream(spark, path, files_per_batch))
    run_to_end(bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}-rejects")
               .option("path", f"{out}-rejects"))
    # All-time totals take lines of any age, so repeats are told by place and not by time.
    good, _ = parse_lines(log_stream(spark, path, files_per_batch).dropDuplicates(["file_name", "line_no"]))
    agg = good.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    res = _last_snapshot(_snapshots(spark, agg, "traffic-per-ip", state_dir, files_per_batch))
    return res.orderBy(F.col("requests").desc(), F.col("bytes").desc(), F.col("ip").asc())


def stream_batch_snapshots(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                           files_per_batch: int = 1) -> DataFrame:
    """Every row of the log stream saved as text in one folder per micro-batch."""
    checkpoint, out = _dirs(spark, "batch-snapshots", state_dir)
    lines = log_stream(spark, source_dir, files_per_batch).select("line")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").text(f"{out}/batch-{batch_id:06d}")

    run_to_end(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return spark.read.text(f"{out}/batch-*").select(F.col("value").alias("line"))


def topic_ip_counts(spark: SparkSession, messages: DataFrame, name: str = "topic-requests",
                    state_dir: str | None = None) -> DataFrame:
    """Lines per IP from a stream of topic messages (binary ``value``, UTF-8 log lines)."""
    lines = messages.select(F.decode(F.col("value"), "UTF-8").alias("line")).where(F.col("line") != "")
    agg = lines.groupBy(F.get(F.split("line", " "), 0).alias("ip")).agg(F.count(F.lit(1)).alias("requests"))
    return _last_snapshot(_snapshots(spark, agg, name, state_dir))


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Subscribe to a Kafka topic from the latest offset (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "latest").load())


# Reference SQL (DuckDB) over the whole table: lines at most 24 hours late all count, so
# the stream must equal these batch results.
STREAM_REQUESTS_PER_IP_SQL = r"""
WITH raw AS (SELECT DISTINCT file_name, line_no, line FROM access_log),
m AS (SELECT regexp_extract(line,
        '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
        ['ip', 'identd', 'user_id', 't']) AS g FROM raw),
r AS (SELECT g.ip, strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM m WHERE g.ip <> '')
SELECT time_bucket(INTERVAL 1 minute, ts) AS window_start,
       time_bucket(INTERVAL 1 minute, ts) + INTERVAL 1 minute AS window_end, ip, count(*) AS requests
FROM r GROUP BY 1, 2, 3
"""

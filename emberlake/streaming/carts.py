"""Carts that customers open and then leave, found while the access log streams in."""

from __future__ import annotations

import threading
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emberlake.functions.columns import is_integer_text
from emberlake.sources.access_log import parse_lines
from emberlake.streaming.logs import LATENESS, _batch_writer, _dirs, log_stream

WAIT_MINUTES = 60
PARTS = 1024
_MINUTE = 60_000_000


class RunLog(StreamingQueryListener):
    """What a stream did: batches, rows read, and the error that ended it, if any."""

    def __init__(self) -> None:
        self.batches, self.rows, self.error = 0, 0, None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.batches += 1
        self.rows += event.progress.numInputRows

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.error = event.exception
        self.ended.set()


def run_logged(spark: SparkSession, writer, timeout_s: float | None = None) -> RunLog:
    """Runs a stream until its input ends, it fails (then it raises) or ``timeout_s`` is over.

    A stopped stream goes on where it was when the same checkpoint is used again.
    """
    log = RunLog()
    spark.streams.addListener(log)
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)
        query.stop()
        log.ended.wait(10)
    finally:
        spark.streams.removeListener(log)
    return log


def _settle(wait: int):
    """Keeps the visits of a group of customers to cart and checkout, and finds the carts that nothing followed in time."""
    visit = ["customer_id", "at", "file_name", "line_no", "is_cart"]

    def settle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs() * 1000
        seen = [pd.DataFrame(dict(zip(visit, state.get)))] if state.exists else []
        visits = pd.concat([*seen, *(b[visit] for b in batches)], ignore_index=True).drop_duplicates().sort_values(visit)
        customer, at = visits["customer_id"], visits["at"]
        left = visits[visits["is_cart"].astype(bool) & ~((customer == customer.shift(-1)) & (at.shift(-1, fill_value=0) <= at + wait))]
        # Until the watermark passes the end of a wait, a late line can still follow the cart.
        kept = visits[at + wait >= watermark]
        if len(kept):
            state.update(tuple(kept[c].tolist() for c in visit))
            state.setTimeoutTimestamp(max(int(kept["at"].min()) + wait, watermark) // 1000 + 1)
        elif state.exists:
            state.remove()
        # The row without a customer tells that the group was looked at, even if no cart waits any more.
        out = pd.DataFrame({"part": key[0], "customer_id": left["customer_id"].astype("Int64"), "at": left["at"].astype("Int64"), "waiting": left["at"] + wait >= watermark})
        yield pd.concat([out, pd.DataFrame({"part": [key[0]], "customer_id": pd.array([None], "Int64"), "at": pd.array([None], "Int64"), "waiting": [True]})])

    return settle


def abandoned_carts(spark: SparkSession, path: str, wait_minutes: int = WAIT_MINUTES, state_dir: str | None = None,
                    timeout_s: float | None = None, files_per_batch: int = 1) -> DataFrame:
    """``customer_id, cart_time`` of each request for the cart that no other for cart or checkout follows in time.

    Reads new log files in folder ``path`` until there are no more or ``timeout_s`` is over; with
    ``state_dir``, a later run goes on from there. Lines up to 24 hours late count. A cart is settled
    once no such line can follow it any more; those that still wait when the run ends are returned as well.
    Customers are looked at in ``PARTS`` groups, as a call for each of them would take most of the time.
    """
    checkpoint, out = _dirs(spark, "abandoned-carts", state_dir)
    requests, _ = parse_lines(log_stream(spark, path, files_per_batch))
    page = F.substring_index("endpoint", "?", 1)
    visits = (requests.withWatermark("request_time", LATENESS).where(is_integer_text("user_id") & page.isin("/cart", "/checkout"))
              .select(F.col("user_id").cast("bigint").alias("customer_id"), "request_time", F.unix_micros("request_time").alias("at"),
                      "file_name", "line_no", (page == "/cart").alias("is_cart"))
              .withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(PARTS)).cast("int")))
    found = visits.groupBy("part").applyInPandasWithState(
        _settle(wait_minutes * _MINUTE), "part int, customer_id long, at long, waiting boolean",
        "customers array<long>, times array<long>, files array<string>, lines array<long>, carts array<boolean>", "update", GroupStateTimeout.EventTimeTimeout)
    run_logged(spark, found.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(out)), timeout_s)
    written = spark.read.schema("part int, customer_id long, at long, waiting boolean, _batch int").parquet(out)
    latest = written.groupBy("part").agg(F.max("_batch").alias("_last"))
    return (written.join(F.broadcast(latest), "part").where("customer_id is not null and (not waiting or _batch = _last)")
            .select("customer_id", F.timestamp_micros("at").alias("cart_time")))

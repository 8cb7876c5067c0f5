"""Jobs whose tasks stay small when tables grow."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.functions import randoms
from emberlake.operators.frames import dedupe_clustered, partitions_for
from emberlake.operators.quantiles import approx_quantiles
from emberlake.plans.retail import revenue_cube_status_month
from emberlake.sources.tables import SCHEMAS
from emberlake.streaming.carts import PARTS, abandoned_carts
from emberlake.streaming.logs import (stream_bytes_per_user, stream_requests_per_ip, stream_sliding_ip_counts, stream_top_ips_per_window,
                                      stream_traffic_per_ip)


def test_larger_tables_get_more_partitions(spark):
    rows = spark.range(1000).select((F.col("id") % 100).alias("k"))
    assert partitions_for(rows) is None and partitions_for(rows, 40) == 25
    once = dedupe_clustered(rows, "k", partitions_for(rows, 40))
    assert once.rdd.getNumPartitions() == 25 and once.count() == 100


def test_draws_in_arrays_equal_the_column(spark):
    rows = spark.range(-40, 40).select(F.xxhash64(F.lit(3), "id").alias("h"),
                                       F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: randoms.poisson(2, 3, "id", i)).alias("x")).collect()
    assert (randoms.poisson_draws(2, np.array([r.h for r in rows]), 30) == np.array([r.x for r in rows])).all()


def test_quantile_states_are_merged_in_more_partitions(spark):
    rows = spark.range(1000).select((F.col("id") % 100).alias("k"), "id")
    found = approx_quantiles(rows, ["k"], "id", [0.5], partitions=25)
    assert found.rdd.getNumPartitions() == 25
    assert {(r.k, r.n, *r.quantiles) for r in found.collect()} == {(k, 10, k + 400.0) for k in range(100)}


def test_cube_counts_orders_without_moving_them_for_each_subset(spark, scratch):
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")

    day = datetime(2024, 3, 5, tzinfo=timezone.utc)
    # Order 1 is listed with two statuses, and has lines of two departments.
    write("shop_orders", [(1, day, 7, "CLOSED"), (1, day, 7, "COMPLETE"), (2, day, 7, "CLOSED")])
    write("order_items", [(1, 1, 1, 1, 5.0, 5.0), (2, 1, 2, 1, 7.0, 7.0), (3, 2, 1, 1, 9.0, 9.0), (4, 1, 1, 1, 2.0, 2.0)])
    write("departments", [(1, "Golf"), (2, "Fitness")])
    write("categories", [(1, 1, "Clubs"), (2, 2, "Weights")])
    write("products", [(i, i, "x", "", 5.0, "") for i in (1, 2)])
    cube = revenue_cube_status_month(spark, scratch)
    assert "Expand" not in cube._jdf.queryExecution().toString()
    found = {(r.order_status, r.department_name): (r.order_count, float(r.revenue)) for r in cube.where("grouping_id in (2, 3, 6, 7)").collect()}
    assert found == {(None, None): (2, 37.0), ("CLOSED", None): (2, 23.0), ("COMPLETE", None): (1, 14.0),
                     (None, "Golf"): (2, 23.0), (None, "Fitness"): (1, 14.0), ("CLOSED", "Golf"): (2, 16.0),
                     ("CLOSED", "Fitness"): (1, 7.0), ("COMPLETE", "Golf"): (1, 7.0), ("COMPLETE", "Fitness"): (1, 7.0)}


def log_rows(requests):
    """Made-up requests of a day: second, user, IP and path."""
    return [("edge/2024-03-01.log", i, f'{ip} - {user} [01/Mar/2024:{s // 3600:02}:{s // 60 % 60:02}:{s % 60:02} +0000] "GET {path} HTTP/1.1" 200 5')
            for i, (s, user, ip, path) in enumerate(requests)]


@pytest.mark.parametrize("length, slide", [(300, 30), (70, 30), (20, 60)])
def test_sliding_windows_store_each_line_once(spark, scratch, length, slide):
    seconds = [40_000 + 37 * i % 1999 for i in range(150)]
    rows = log_rows([(s, "-", f"10.0.0.{s % 2}", "/") for s in seconds])
    spark.createDataFrame(rows, SCHEMAS["access_log"]).coalesce(1).write.parquet(f"{scratch}/log")
    got = stream_sliding_ip_counts(spark, f"{scratch}/log", f"{length} seconds", f"{slide} seconds", state_dir=f"{scratch}/state")
    day = 1_709_251_200
    want = Counter((day + start, f"10.0.0.{s % 2}") for s in seconds for start in range(s - s % slide, s - length, -slide))
    assert {(r.a, r.ip): r.requests for r in got.select(F.unix_timestamp("window_start").alias("a"), "ip", "requests").collect()} == want
    assert got.where(F.unix_timestamp("window_end") - F.unix_timestamp("window_start") != length).isEmpty()
    assert spark.read.parquet(f"{scratch}/state/out").count() <= len(rows)


@pytest.mark.parametrize("job", [stream_requests_per_ip, stream_traffic_per_ip])
def test_state_of_larger_batches_is_dealt_over_more_partitions(spark, scratch, job):
    rows = log_rows([(i, "-", f"10.0.0.{i % 5}", "/") for i in range(60)])
    spark.createDataFrame(rows, SCHEMAS["access_log"]).coalesce(1).write.parquet(f"{scratch}/log")
    files = int(spark.conf.get("spark.sql.shuffle.partitions")) + 3
    got = job(spark, f"{scratch}/log", state_dir=f"{scratch}/state", files_per_batch=files)
    assert got.agg(F.sum("requests")).first()[0] == 60
    assert len([f for f in os.listdir(f"{scratch}/state/checkpoint/state/0") if f.isdigit()]) == files
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == files - 3


@pytest.mark.parametrize("job", [stream_top_ips_per_window, stream_bytes_per_user, stream_requests_per_ip, stream_traffic_per_ip])
def test_log_streams_keep_their_state_on_disk(spark, scratch, job):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    rows = log_rows([(i, 7, f"10.0.0.{i % 5}", "/") for i in range(60)])
    spark.createDataFrame(rows + rows[:9], SCHEMAS["access_log"]).coalesce(1).write.parquet(f"{scratch}/log")
    assert job(spark, f"{scratch}/log", state_dir=f"{scratch}/state").agg(F.sum("requests")).first()[0] == 60
    with open(f"{scratch}/state/checkpoint/offsets/0") as f:
        assert "RocksDB" in f.read()
    assert spark.conf.get(name) == before


def test_carts_of_many_customers_are_settled_in_groups(spark, scratch):
    rows = log_rows([(i, i, "10.0.0.1", "/cart") for i in range(3000)] + [(3100, i, "10.0.0.1", "/checkout") for i in range(0, 3000, 2)])
    spark.createDataFrame(rows, SCHEMAS["access_log"]).coalesce(1).write.parquet(f"{scratch}/log")
    got = abandoned_carts(spark, f"{scratch}/log", state_dir=f"{scratch}/state")
    assert sorted(r.customer_id for r in got.collect()) == list(range(1, 3000, 2))
    assert spark.read.parquet(f"{scratch}/state/out").where("customer_id is null").groupBy("_batch").count().agg(F.max("count")).first()[0] <= PARTS

"""Abandoned carts: a stream that is stopped and resumed gives the result of plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from emberlake.sources.tables import SCHEMAS
from emberlake.streaming.carts import abandoned_carts

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def log_line(minutes, user, path):
    """A made-up request."""
    when = (START + timedelta(minutes=minutes)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'10.0.0.1 - {user} [{when}] "GET {path} HTTP/1.1" 200 5 "-" "agent"'


def left_carts(visits, wait=60):
    out = []
    for user in {v[0] for v in visits}:
        own = sorted((at, file, line, path) for u, at, file, line, path in visits if u == user)
        for (at, *_, path), after in zip(own, own[1:] + [None]):
            if path.startswith("/cart") and (after is None or after[0] > at + wait):
                out.append((user, START.replace(tzinfo=None) + timedelta(minutes=at)))
    return sorted(out)


@pytest.fixture
def days():
    """Six days of requests; lines are up to 20 hours late and some are shipped twice."""
    rng = random.Random(6)
    visits = []
    for day in range(6):
        for line in range(120):
            at = day * 1440 + rng.randrange(1440) - (rng.randrange(1200) if rng.random() < 0.1 and day else 0)
            visits.append((rng.randint(1, 6), at, f"edge/{day}.log", line, rng.choice(["/cart", "/cart?x=1", "/checkout"])))
    visits += [(9, 100, "edge/0.log", 900, "/cart"), (9, 160, "edge/0.log", 901, "/checkout"), (8, 100, "edge/0.log", 902, "/cart"),
               (8, 161, "edge/0.log", 903, "/cart"), (8, 161, "edge/0.log", 904, "/checkout")]
    return visits


def ship(spark, visits, day, folder):
    rows = [(file, line, log_line(at, user, path)) for user, at, file, line, path in visits if file == f"edge/{day}.log"]
    rows += rows[:10] + [(f"edge/{day}.log", 1000, log_line(day * 1440, "-", "/cart")), (f"edge/{day}.log", 1001, "cut off"),
                         (f"edge/{day}.log", 1002, log_line(day * 1440, 1, "/Cart"))]
    spark.createDataFrame(rows, SCHEMAS["access_log"]).coalesce(1).write.mode("append").parquet(folder)


def result(df):
    return sorted((r.customer_id, r.cart_time) for r in df.collect())


def test_stopped_and_resumed_stream_equals_one_pass(spark, scratch, days):
    folder, state = f"{scratch}/log", f"{scratch}/state"
    for day in range(3):
        ship(spark, days, day, folder)
    half = [v for v in days if v[2] < "edge/3"]
    assert result(abandoned_carts(spark, folder, state_dir=state)) == left_carts(half)
    for day in range(3, 6):
        ship(spark, days, day, folder)
    abandoned_carts(spark, folder, state_dir=state, timeout_s=1)
    assert result(abandoned_carts(spark, folder, state_dir=state)) == left_carts(days)
    assert result(abandoned_carts(spark, folder, files_per_batch=6, wait_minutes=30)) == left_carts(days, 30)

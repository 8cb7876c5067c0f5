"""Quantiles, resampled intervals, invoices and forecasts against plain Python."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.functions import randoms
from emberlake.operators.positions import with_positions, zip_by_position
from emberlake.operators.quantiles import approx_quantiles
from emberlake.plans import order_values
from emberlake.plans.demand import station_demand_forecast
from tests.oracle import check, duck

BASKETS = """
WITH l AS (SELECT DISTINCT * FROM order_items), t AS (SELECT order_item_order_id AS o, sum(order_item_subtotal) AS total FROM l GROUP BY 1)
SELECT order_item_product_id, list(total) FROM (SELECT DISTINCT order_item_product_id, order_item_order_id AS o FROM l) JOIN t USING (o) GROUP BY 1
"""


def rank_error(values, found, share):
    """How far, as a share of all values, the ranks of ``found`` are from ``share``."""
    values = np.sort(values)
    below, upto = np.searchsorted(values, found - 0.01), np.searchsorted(values, found + 0.01, side="right")
    return max(below / len(values) - share, share - upto / len(values), 0)


def test_basket_quantiles_are_near_the_exact_ones(spark, sf):
    got = {r.product_id: r for r in order_values.product_basket_value_quantiles(spark, sf).collect()}
    want = dict(duck(sf).execute(BASKETS).fetchall())
    assert got.keys() == want.keys()
    for product, totals in want.items():
        r = got[product]
        assert r.orders == len(totals) and r.p10 <= r.p50 <= r.p90
        assert max(rank_error(totals, v, q) for v, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9))) <= 0.01


def test_quantiles_of_a_group_spread_over_many_tasks(spark):
    rng = np.random.default_rng(3)
    values = np.exp(rng.normal(size=200_000))
    rows = [(k, float(v)) for k, v in zip([None, "a"] * 100_000, values)] + [("b", 1.0), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(40)
    got = {r.k: (r.n, r.quantiles) for r in approx_quantiles(df, ["k"], "v", [0.0, 0.25, 0.5, 0.999], points=400).collect()}
    assert got["b"] == (1, [1.0] * 4) and "c" not in got
    for key, part in ((None, values[::2]), ("a", values[1::2])):
        assert got[key][0] == 100_000
        assert max(rank_error(part, v, q) for v, q in zip(got[key][1], [0.0, 0.25, 0.5, 0.999])) <= 0.0075


def test_positions_do_not_depend_on_the_partitioning(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(0, 50), rng.randint(-9, 9)) for i in range(2000)]
    want, total = {}, 0
    for n, (i, group, x) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), 1):
        total += x
        want[i] = (n, total)
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "i long, g int, x long").repartition(parts)
        got = with_positions(df, ["g", "i"], "n", {"so_far": "x"}).collect()
        assert {r.i: (r.n, r.so_far) for r in got} == want
    names = spark.createDataFrame([(c,) for c in "dbac"], "name string")
    assert {tuple(r) for r in zip_by_position(names, ["name"], spark.range(10, 13), ["id"]).collect()} == {("a", 10), ("b", 11), ("c", 12)}


def test_invoices(spark, sf):
    check(order_values.order_invoices(spark, sf), order_values.ORDER_INVOICES_SQL, sf)
    own = {r.order_id: r.invoice_no for r in order_values.order_invoices(spark, sf).collect()}
    other = order_values.order_invoices(spark, sf, spark.range(500, 600).withColumn("no", F.col("id") * 2).select("no")).collect()
    assert len(other) == 100 and all(r.invoice_no == 2 * (own[r.order_id] + 499) for r in other)


@pytest.mark.parametrize("column, mean, variance", [("uniform", 0.5, 1 / 12), ("normal", 0, 1), ("poisson", 1, 1), ("wide", 7.5, 7.5)])
def test_random_columns(spark, column, mean, variance):
    drawn = {"uniform": lambda: randoms.uniform(5, "id"), "normal": lambda: randoms.normal(5, "id"),
             "poisson": lambda: randoms.poisson(1, 5, "id"), "wide": lambda: randoms.poisson(7.5, 5, "id")}[column]()
    n = 200_000
    got = spark.range(n).select(drawn.alias("x")).agg(F.avg("x"), F.var_samp("x"), F.min("x")).first()
    assert abs(got[0] - mean) < 5 * (variance / n) ** 0.5 and abs(got[1] / variance - 1) < 0.03
    assert column == "normal" or got[2] >= 0
    again = [spark.range(100).repartition(p).select("id", drawn.alias("x")).orderBy("id").collect() for p in (1, 6)]
    assert again[0] == again[1]


def test_bootstrap_intervals(spark, sf):
    got = {r.status: r for r in order_values.order_total_bootstrap(spark, sf).collect()}
    want = duck(sf).execute("""
        WITH o AS (SELECT DISTINCT order_id, upper(trim(order_status)) AS s FROM shop_orders),
        t AS (SELECT order_item_order_id AS order_id, sum(order_item_subtotal) AS total FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
        SELECT s, count(*), avg(total), stddev_samp(total) / sqrt(count(*)) FROM o JOIN t USING (order_id) GROUP BY 1""").fetchall()
    assert got.keys() == {r[0] for r in want}
    for status, orders, mean, error in want:
        r = got[status]
        assert r.orders == orders and r.mean_total == pytest.approx(mean) and r.lower <= r.upper
        if orders >= 1000:
            assert abs(r.lower - (mean - 1.96 * error)) < 0.5 * error and abs(r.upper - (mean + 1.96 * error)) < 0.5 * error


def test_forecast_finds_a_weekly_pattern_with_a_trend(spark, scratch):
    """Station 1 has a trip more every week and two more on Mondays, station 2 a single one."""
    rows, start = [], date(2024, 1, 1)
    for i in range(56):
        day = start + timedelta(days=i)
        rows += [(f"{day.month}/{day.day}/{day.year} 0:05", 1)] * (1 + i // 7 + 2 * (day.weekday() == 0))
    rows += [("2/3/2024 23:59", 2), ("no time", 2)]
    trips = [(i, 60, when, "a", terminal, when, "b", 3, 4, "Customer", None) for i, (when, terminal) in enumerate(rows)]
    from emberlake.sources.tables import SCHEMAS
    spark.createDataFrame(trips + trips[:5], SCHEMAS["bike_trips"]).write.parquet(f"{scratch}/bike_trips.parquet")
    got = {(r.terminal, r.day): r.forecast for r in station_demand_forecast(spark, scratch).collect()}
    assert len(got) == 14
    for i in range(56, 63):
        day = start + timedelta(days=i)
        assert got[1, day] == pytest.approx(9 + 2 * (day.weekday() == 0), abs=0.6)
        assert abs(got[2, day]) < 0.3
    last = station_demand_forecast(spark, scratch, 1, lambda days, trips, ahead: trips[-len(ahead):]).collect()
    assert {(r.terminal, r.forecast) for r in last} == {(1, 8.0), (2, 0.0)}

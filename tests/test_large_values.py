"""Cases that small tables don't show: many rows per category, large ids, united results."""

from __future__ import annotations

import pytest

from emberlake.operators.frames import running_sums_descending
from emberlake.operators.stats import chi_square_uniform
from emberlake.plans import bikes, records


def test_running_sums_survive_a_union(spark):
    df = spark.range(1, 101).selectExpr("cast(id as double) k", "1.0D x")
    both = running_sums_descending(df, "k", ["x"], 4).union(running_sums_descending(df, "k", ["x"], 4))
    assert sorted(r.cum_x for r in both.collect()) == sorted(2 * [float(i) for i in range(1, 101)])


def test_chi_square_of_billions(spark):
    counts = spark.createDataFrame([("a", 4_000_000_000), ("b", 5_000_000_000)], "c string, n long")
    assert chi_square_uniform(counts, "n") == (pytest.approx(1e18 / 2 / 4.5e9, rel=1e-6), 1)


def test_cut_json_keeps_its_whole_id(spark):
    # The second text is cut off on purpose.
    df = spark.createDataFrame([(5, '{"order_id": 5}'), (1_000_000_005, '{"order_id": 1000000')], "order_id long, value string")
    assert [tuple(r) for r in records.unparsable_json(df, "value", "order_id long").collect()] == [
        (1_000_000_005, '{"order_id": 1000000')]


def test_centres_without_members_are_reported(spark):
    points = spark.createDataFrame([(0.0, 0.0, 3)], "lat double, long double, _w long")
    rows = bikes._cluster_table(spark, points, ["lat", "long"], [[0.0, 0.0], [9.0, 9.0]]).collect()
    assert sorted((r.cluster, r.points) for r in rows) == [(0, 3), (1, 0)]

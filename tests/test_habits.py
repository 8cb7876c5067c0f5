"""Customer habits, bike moves and time use, against reference SQL and hand-written rows."""

from __future__ import annotations

import pytest

from emberlake.plans import diaries, fleet, habits
from tests.oracle import check

CASES = [
    (habits.monthly_retention, habits.MONTHLY_RETENTION_SQL),
    (habits.lapsed_customers, habits.LAPSED_CUSTOMERS_SQL),
    (habits.products_bought_together, habits.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (habits.conversion_funnel, habits.CONVERSION_FUNNEL_SQL),
    (fleet.station_bike_balance, fleet.STATION_BIKE_BALANCE_SQL),
    (fleet.bike_relocations, fleet.BIKE_RELOCATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    check(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_activity_columns_take_the_longest_beginning():
    names = ["teage", "t010101", "t180381", "t180501", "t180701", "t500101", "t050101"]
    assert diaries.activity_columns(names) == {
        "primary_needs": ["t010101", "t180381"], "work": ["t180501", "t050101"], "other": ["t180701"]}


def test_respondent_hours(spark):
    rows = spark.createDataFrame(
        [(1, 1, 22, 60, 120, 30, 9), (5, 1, 40, 60, 60, 60, 9), (-1, 2, 56, None, 0, 90, 9)],
        "telfs int, tesex int, teage int, t010101 int, t050101 int, t020101 int, t500101 int")
    assert [tuple(r) for r in diaries.respondent_hours(rows).collect()] == [
        ("working", "male", "young", 1.0, 2.0, 0.5), ("not working", "female", "elder", 0.0, 0.0, 1.5)]


def test_time_use_summary_covers_the_day(spark, sf):
    rows = diaries.time_use_summary(spark, sf).collect()
    assert 0 < len(rows) <= 12 and all(20 < r.primary_needs + r.work + r.other <= 24.2 for r in rows)

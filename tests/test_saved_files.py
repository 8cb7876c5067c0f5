"""Jobs on folders of files, and the survey's tree, on small files made up for the tests."""

from __future__ import annotations

import json
import os

import pytest

from emberlake.plans import survey
from tests.oracle import check


def write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_activities_are_those_of_the_header(spark, sf, scratch):
    spark.read.parquet(f"{sf}/time_use.parquet").write.csv(f"{scratch}/survey", header=True)
    check(survey.activity_participation(spark, f"{scratch}/survey"), survey.ACTIVITY_PARTICIPATION_SQL, sf)


def test_tree_uses_the_answers_that_tell_the_status(spark, scratch):
    """Status -1 is known by a category, 5 by long leisure; age says nothing."""
    rows = [(i, -1 if i % 3 == 0 else 5 if i % 7 > 3 else 1, i % 3 == 0, 30 + i % 40, 500 if i % 7 > 3 else i % 100) for i in range(1000)]
    (spark.createDataFrame([(i, s, int(c), a, t) for i, s, c, a, t in rows],
                           "respondent_id long, telfs int, tesex int, teage int, t120101 int").write.parquet(f"{scratch}/time_use.parquet"))
    tree = survey.fit_work_status(spark, scratch)
    got = {r.feature: r for r in tree.features.collect()}
    assert [got[f].position for f in ("tesex", "teage", "t120101")] == [1, 2, 3]
    assert got["tesex"].categories == 2 and got["teage"].categories is None and got["teage"].importance == pytest.approx(0, abs=1e-9)
    assert sum(r.importance for r in got.values()) == pytest.approx(1)
    assert tree.accuracy == tree.weighted_f1 == 1 and tree.predictions.count() == 300
    assert {tuple(r) for r in tree.predictions.distinct().collect()} == {(-1, -1), (1, 1), (5, 5)}

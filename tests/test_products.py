"""Product features, views beside purchases, formula models and delimited feeds."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql.types import StructType

from emberlake.plans import feeds, formulas, products
from tests.oracle import check

CASES = [
    (products.product_feature_table, products.PRODUCT_FEATURE_TABLE_SQL),
    (products.viewed_and_bought_products, products.VIEWED_AND_BOUGHT_PRODUCTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    check(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_gaps_get_the_mean_of_complete_rows(spark):
    rows = spark.createDataFrame([(1, 1.0, 2.0), (2, 3.0, 4.0), (3, None, 9.0), (4, None, None)], "id int, a double, b double")
    assert [tuple(r) for r in products.fill_gaps(rows, ("a", "b"), 1).orderBy("id").collect()] == [
        (1, 1.0, 2.0), (2, 3.0, 4.0), (3, 2.0, 9.0)]


def test_formula_coefficients_are_least_squares(spark, tiny):
    rows = formulas.order_measures(spark, tiny).toPandas()
    values = sorted(rows.status.unique())[1:]
    x = np.column_stack([np.ones(len(rows)), rows.lines, rows.hour, *[(rows.status == v) for v in values]]).astype(float)
    want = dict(zip(["(Intercept)", "lines", "hour", *[f"status_{v}" for v in values]], np.linalg.lstsq(x, rows.total, rcond=None)[0]))
    got = {r.term: r.coefficient for r in formulas.order_total_formula(spark, tiny).collect()}
    assert got == pytest.approx(want, rel=1e-5, abs=1e-5)


def test_only_fitting_lines_are_loaded(spark, scratch):
    # Invented lines, some of them broken on purpose.
    lines = ["1,2,0.5", "1,2,0.5", "2,n/a,1.0", "3,4", "4,5,6.0,7", "5,,", ""]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{scratch}/lines")
    schema = StructType.fromDDL("id bigint, n int, x double")
    name = f"lines_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} (id bigint, n int, x double) USING parquet LOCATION '{scratch}/table'")
    want = [(1, 2, 0.5), (1, 2, 0.5), (5, None, None)]
    table = feeds.append_file(spark, f"{scratch}/lines", name, schema)
    assert sorted(tuple(r) for r in table.collect()) == want
    assert feeds.append_file(spark, f"{scratch}/lines", name, schema).count() == 2 * len(want)


def test_feed_types_come_from_all_values(spark, scratch):
    text = 'id,big,price,name,none\n1,5000000000,1,"a ""b"", c\nd",\n2,1,2.5,7,\n'
    with open(f"{scratch}/feed.csv", "w") as f:
        f.write(text)
    feed = feeds.read_untyped_feed(spark, f"{scratch}/feed.csv")
    assert [f.dataType.simpleString() for f in feed.schema.fields] == ["int", "bigint", "double", "string", "string"]
    assert [tuple(r) for r in feed.orderBy("id").collect()] == [(1, 5000000000, 1.0, 'a "b", c\nd', None), (2, 1, 2.5, "7", None)]

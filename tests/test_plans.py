"""Plans read only the columns that their job needs."""

from __future__ import annotations

import re

import pytest

from emberlake.plans import retail


@pytest.mark.parametrize("job,columns", [
    (retail.daily_order_count, "order_item_order_id"),
    (retail.top_products_by_revenue, "order_item_id order_item_order_id order_item_product_id order_item_subtotal"),
], ids=["daily_order_count", "top_products_by_revenue"])
def test_columns_read_from_lines(spark, tiny, job, columns):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = [set(re.findall(r"(\w+):", x)) for x in re.findall(r"order_items\.parquet.*?ReadSchema: struct<(.*?)>", plan)]
    assert read and all(r == set(columns.split()) for r in read)

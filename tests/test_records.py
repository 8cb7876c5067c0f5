"""JSON texts that parse and those that don't end up apart."""

from __future__ import annotations

from emberlake.plans.records import unparsable_json


def test_parsed_and_broken_json(spark):
    # Invented records, two of them broken on purpose.
    texts = ['{"id": 1, "status": "NEW"}', '{"id": 2}', '{"id": 3, "sta', "no json", '{"id": null, "status": "é"}']
    rows = spark.createDataFrame([(10 + i, t) for i, t in enumerate(texts)], "key long, text string")
    broken = unparsable_json(rows, "text", "id long, status string", "orders_read")
    assert sorted(tuple(r) for r in broken.collect()) == [(12, texts[2]), (13, texts[3])]
    read = {tuple(r) for r in spark.table("orders_read").collect()}
    assert read == {(1, "NEW"), (2, None), (None, "é")}

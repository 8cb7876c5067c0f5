"""Lines that differ in their numbers only are different facts, not copies."""

from __future__ import annotations

from emberlake.llm.fuzzy_lines import repeated_lines


def test_rows_of_number_tables_stay(spark):
    # Invented lines.
    texts = ["sales 2019 were 123 units", "sales 2023 were 987 units", "Sales 2019 were 123 units!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.removed) for r in repeated_lines(docs).collect()] == [(2, [0])]

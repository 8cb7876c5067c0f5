"""Stages that return documents leave columns of any name as they are."""

from __future__ import annotations

import pytest

from emberlake.llm.decontamination import without_leaks
from emberlake.llm.fuzzy_lines import drop_repeated_lines
from emberlake.llm.mixing import mixed_documents
from emberlake.llm.near_duplicates import one_per_group


@pytest.mark.parametrize("stage", [drop_repeated_lines, one_per_group, lambda docs: without_leaks(docs, docs.sparkSession.createDataFrame(
    [(1, "an item of the benchmark that no text here holds")], "item_id long, text string")), mixed_documents])
def test_clashing_and_dotted_names(spark, stage):
    columns = ["doc_id", "text", "source", "_id", "_hash", "_removed", "_SIZE", "a.b"]
    rows = [(i, f"words of text number {i} that {'abcdefgh'[i]} stand alone here", "s", *"vwxyz") for i in range(4)]
    got = stage(spark.createDataFrame(rows, ", ".join(f"`{c}` {'long' if c == 'doc_id' else 'string'}" for c in columns)))
    assert [c for c in got.columns if c != "taken"] == columns
    kept = got.collect()
    assert kept and all(tuple(r)[3:8] == tuple("vwxyz") for r in kept)

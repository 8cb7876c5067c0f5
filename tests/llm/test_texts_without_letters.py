"""Emoji carry combining marks, which alone make no word."""

from __future__ import annotations

from emberlake.llm.language_id import fit_languages, predict_languages


def test_marks_without_a_letter_have_no_language(spark):
    known = [(i, "the cat and the dog", "en") if i % 2 else (i, "el gato y el perro", "es") for i in range(40)]
    docs = spark.createDataFrame(known + [(50, "❤️ 12", None), (51, "❤️ the dog", None), (52, "él gato", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("lang is not null"))
    got = {r.doc_id: r.lang_pred for r in predict_languages(docs.where("doc_id >= 50"), model, ["doc_id"]).collect()}
    assert got == {50: "und", 51: "en", 52: "es"}

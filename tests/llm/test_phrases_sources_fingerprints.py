"""Phrases, source differences and fingerprints against plain Python on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberlake.llm.collocations import collocations
from emberlake.llm.piecewise_hashes import (compare_with_edits, fingerprint, fingerprint_likeness, fingerprints,
                                            likeness)
from emberlake.llm.source_audit import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, n string, term string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Few words in many orders, so that phrases recur; with nulls, repeated rows and one long text."""
    rng = random.Random(11)
    vocabulary = ["new", "York", "city", "the", "THE", "of", "École", "2024", "state-of", "art"]

    def text(n):
        return "".join(rng.choice(vocabulary[:rng.randint(2, 10)]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n"]) for _ in range(n))

    out = [(i, text(rng.randint(0, 60)), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", "é", None]), "x", "y")
           for i in range(150)]
    out += [out[3]] * 5 + [(None, None, None, None, None, None), (900, "", "fr", "a", "x", "y"), (901, " \t\n", "fr", "b", "x", "y"),
                           (902, text(5000), "en", "a", "x", "y")]
    return out


def phrases(rows, least, most):
    found, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            found.update((lang, *piece[i:i + n]) for n in range(1, 5) for i in range(len(piece) - n + 1))
    common = {p: n for p, n in found.items() if len(p) > 2 and n >= least}
    by_lang = defaultdict(list)
    for (lang, *phrase), a in common.items():
        if any(len(o) > len(phrase) + 1 and o[0] == lang and 100 * n >= 80 * a
               and any(list(o[i:i + len(phrase)]) == phrase for i in range(1, len(o))) for o, n in common.items()):
            continue
        cuts = [(found[(lang, *phrase[:k])], found[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
        score, k = min((2000000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
        by_lang[lang].append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
    return {(lang, i + 1, phrase.decode(), -a, left, right, words[lang], -score) for lang, ranked in by_lang.items()
            for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most])}


@pytest.mark.parametrize("sieve_bits", [1 << 27, 1 << 15])
def test_phrases_equal_plain_counts(spark, rows, sieve_bits):
    """Also with a sieve so small that it is nearly full."""
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=6, most=60, sieve_bits=sieve_bits)
    assert {tuple(r) for r in got.collect()} == phrases(rows, 6, 60)


def differences(rows, least):
    uses, docs, groups = Counter(), Counter(), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        uses.update((lang, source, t) for t in terms)
        docs.update((lang, t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        terms = [t for (of, t), n in docs.items() if of == lang and n >= least]
        sources = [s for of, s in groups if of == lang]

        def shares(counts):
            return [1 + 10**9 * (c + 2) // (sum(counts) + 2 * len(terms)) for c in counts]

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        counts = {s: [uses[lang, s, t] for t in terms] for s in sources}
        whole = shares([sum(c) for c in zip(*counts.values())])
        for s in sources:
            p = shares(counts[s])
            pairs = [(-sum(map(distance, p, shares(counts[t]))), t.encode()) for t in sources if t != s]
            own = [(-distance(x, q), t.encode()) for t, x, q, c in zip(terms, p, whole, counts[s]) if c and x > q]
            out |= {(lang, s, part, t.decode(), -v, i + 1) for part, ranked in (("pair", sorted(pairs)), ("term", sorted(own)[:10]))
                    for i, (v, t) in enumerate(ranked)}
    return out


def test_source_differences_equal_plain_sums(spark, rows):
    got = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), least_documents=4)
    assert {tuple(r) for r in got.collect()} == differences(rows, 4)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert not collocations(empty).collect() and not audit_sources(empty).collect() and not compare_with_edits(empty).collect()


def test_edited_texts_and_their_digests(spark, rows):
    docs = [r for r in rows if r[0] is not None and r != rows[3]] + [(None, None, None, None, None, None)]
    texts = [r[1] or "" for r in sorted(docs, key=lambda r: (r[0] is None, -(r[0] or 0)))]
    ids = sorted([r[0] for r in docs], key=lambda i: (i is None, -(i or 0)))
    wanted = {}
    for i, text, after in zip(ids, texts, texts[1:] + texts[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        f, g, n = fingerprints(pa.array([text, edited, after]))
        wanted[i] = (len(text), sha256(edited.encode()).hexdigest(), f, g, likeness(f, g), likeness(f, n))
    got = compare_with_edits(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()
    assert len(got) == len(docs) and {r[0]: tuple(r[1:]) for r in got} == wanted


def test_fingerprints_follow_edits_and_part_unrelated_texts(spark):
    rng = random.Random(13)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)) for n in (40, 400, 4000, 40000)]
    for text in texts:
        half = len(text) // 2
        own, again, moved, inserted, other = fingerprints(pa.array(
            [text, text, "x" + text, text[:half] + " a few words more " + text[half:], text[::-1]]))
        assert own == again and len(own) < 600
        assert likeness(own, moved) > 0.9 and likeness(own, inserted) > 0.7 and likeness(own, other) < 0.1
    repeated = fingerprints(pa.array(["over and over " * 100_000]))[0]
    assert len(repeated) < 600
    got = spark.createDataFrame([("some text", "some text"), (None, ""), ("some text", "quite another one")], "a string, b string").select(
        fingerprint_likeness(fingerprint("a"), fingerprint("b")).alias("x")).collect()
    assert [r.x for r in got][:2] == [1.0, 1.0] and got[2].x < 0.5
    assert spark.range(1).select(fingerprint_likeness(F.lit(None).cast("string"), F.lit("2::")).alias("x")).first().x is None

"""Text corpus operators against brute force on small invented texts.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import random
import re
from collections import Counter
from urllib.parse import quote

import pytest

from emberlake.llm.components import connected_components
from emberlake.llm.decontamination import contaminated, without_leaks
from emberlake.llm.fuzzy_lines import drop_repeated_lines, repeated_lines
from emberlake.llm.language_id import fit_languages, predict_languages
from emberlake.llm.license_scan import find_licenses
from emberlake.llm.mixing import mix_sources, mixed_documents
from emberlake.llm.near_duplicates import near_duplicates, one_per_group
from emberlake.llm.quality_rules import at_most, judge_quality, text_counts
from emberlake.llm.quality_votes import fit_quality, good_documents, score_quality
from emberlake.llm.repeated_passages import remove_repeated_passages
from emberlake.llm.secret_scan import KINDS, all_secrets, scan_secrets

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n):
    return ["".join(rng.choice("abdeiknorst") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def table(spark, texts):
    """Rows with ids from 0, and a column whose name an operator also uses."""
    rows = [(i, t, "en", f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and blank texts, a very long one, and repeated rows."""
    long = " ".join(words(random.Random(5), 30_000))
    rows = [(1, None, None, None, None), (None, "some text without an id here", "en", "a", None), (2, "", "en", "a", "x"),
            (3, " \n\t ", "en", None, "x"), (4, long, "en", "b", "x"), (5, "tiny", "fr", "b", "x")]
    rows += [(6, "the same row stands here two times over", "en", "a", "x")] * 2
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    edges += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = sorted((root(a), root(b)))
        parent[rb] = ra
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: root(x) for x in linked}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = words(rng, rng.randint(30, 120))
        for edits in range(8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words(rng, 1))
            texts.append(" ".join(copy))
    texts += ["one two", "ONE two", "three", "", None, texts[0].upper()]
    sets = []
    for t in texts:
        w = [x.lower() for x in WORD.findall(t or "")]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    docs = table(spark, texts)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in range(len(texts)) if label[i] == i)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(3)
    shared = [" ".join(words(rng, 60))[:n] for n in (49, 50, 51, 130)]
    texts = [" ".join(words(rng, 20)) + s + " ".join(words(rng, rng.randint(0, 30))) for s in shared for _ in range(3)]
    texts += ["é" * 80, "a" * 120, "ab" * 40, "short", "", None, texts[0]]
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for i, b in enumerate(raw):
        for p in range(len(b) - 49):
            seen.setdefault(b[p:p + 50], []).append((i, p))
    gone = [set() for _ in raw]
    for places in seen.values():
        if len(places) > 1:
            for i, p in places:
                gone[i].update(range(p, p + 50))
    got = {r.doc_id: r for r in remove_repeated_passages(table(spark, texts), length=50).collect()}
    for i, b in enumerate(raw):
        runs = sum(p - 1 not in gone[i] for p in gone[i])
        kept = bytes(c for p, c in enumerate(b) if p not in gone[i])
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(b), len(gone[i]), runs, kept)


def test_fuzzy_lines_keep_the_first_of_a_group(spark):
    rng = random.Random(4)
    line = words(rng, 400)
    near = list(line)
    near[30] = "changed"
    docs = table(spark, ["\n".join([" ".join(words(rng, 30)), " ".join(line)]), " ".join(line).upper() + "!\nshort line here",
                         "short line here\n" + " ".join(words(rng, 40)), " ".join(line), "only\n" + " ".join(near)])
    got = {r.doc_id: r.removed for r in repeated_lines(docs).collect()}
    assert got == {1: [0], 3: [0], 4: [1]}
    cleaned = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert cleaned[1] == "short line here" and 3 not in cleaned and cleaned[4] == "only"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_fuzzy_lines_equal_brute_force(spark):
    rng = random.Random(8)
    lines = []
    for n in (8, 9, 10, 13, 14, 20, 27, 34, 40, 60):
        base = words(rng, n)
        for edits in range(0, n * 15 // 100 + 3):
            for kind in ("replace", "add", "remove", "any"):
                copy = list(base)
                for _ in range(edits):
                    at, how = rng.randrange(len(copy)), rng.choice(["replace", "add", "remove"]) if kind == "any" else kind
                    copy[at:at + (how != "add")] = [] if how == "remove" else words(rng, 1)
                lines.append(copy)
    rng.shuffle(lines)
    label = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            longest = max(len(a), len(b))
            if label[i] != label[j] and 100 * abs(len(a) - len(b)) <= 15 * longest and 100 * edit_distance(a, b) <= 15 * longest:
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    got = {r.doc_id for r in repeated_lines(table(spark, [" ".join(x) for x in lines])).collect()}
    assert got == {i for i, x in enumerate(label) if x != i}


def test_leaks_are_found_and_clean_texts_stay(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in (12, 40, 60, 4)]
    edited = list(items[2])
    edited[20] = "different"
    texts = [" ".join(words(rng, 80) + i + words(rng, 50)) for i in (items[0], items[1], edited)]
    texts += [" ".join(words(rng, 100)), " ".join(items[1]), " ".join(items[2][:15] + words(rng, 50)), " ".join(items[3])]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    docs = table(spark, texts)
    got = {(r.doc_id, r.item_id, r.first_word) for r in contaminated(docs, bench).collect()}
    assert got == {(0, 0, 80), (1, 1, 80), (2, 2, 80), (4, 1, 0)}
    assert sorted(r.doc_id for r in without_leaks(docs, bench).collect()) == [3, 5, 6]


def test_partial_leaks_equal_brute_force(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in (15, 20, 35, 40, 50, 59) for _ in range(3)]
    texts = []
    for item in items:
        for gone in range(len(item) // 7 + 2):
            for part in (item[gone:], item[:len(item) - gone], item[gone // 2:len(item) - gone + gone // 2]):
                texts += [words(rng, 30) + part + words(rng, 30), part]
        half = len(item) // 2
        texts.append(words(rng, 30) + item[2:half] + words(rng, 4) + item[half:-2] + words(rng, 30))
    shingles = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            if set(shingles(text)) & set(shingles(item)):
                known, windows = shingles(item), range(max(1, len(text) - len(item) + 1))
                best = max((known & w).total() / (known | w).total() for w in (shingles(text[s:s + len(item)]) for s in windows))
                if best >= 0.75:
                    expected[d, i] = best
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in contaminated(table(spark, [" ".join(t) for t in texts]), bench).collect()}
    assert got == pytest.approx(expected)


def test_mix_meets_targets_exactly_and_repeats(spark):
    rng = random.Random(7)
    docs = table(spark, [" ".join(words(rng, rng.randint(0, 60))) for _ in range(300)])
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == int(target)
        assert all(r.taken <= 2 * r["size"] for r in own) and target <= 2 * own[0].source_size
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    mixed = mixed_documents(docs).collect()
    assert sum(len(WORD.findall(r.text)) for r in mixed) == sum(r.taken for r in rows) == sum(r.taken for r in mixed)


def test_counts_equal_plain_python(spark):
    texts = ["a b c a b c\nx\nx\n \n \n", "Ünï çödé | # *\n\nÜnï çödé", "one\ttwo\x0bthree one\ttwo three", "", None]
    got = {r.doc_id: r for r in text_counts(table(spark, texts), ["doc_id"]).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        windows = [tuple(w[j:j + 3]) for j in range(len(w) - 2)]
        covered = {j + k for j, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))


def test_binomial_bound_is_exact():
    assert at_most(0, 10, 0.1) == pytest.approx(0.9**10)
    assert at_most(2, 4, 0.5) == pytest.approx(11 / 16)


def test_secrets_in_nested_layers():
    plain = 'my password = "hunter2222" ok'
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    assert all_secrets(plain) == {(3, 0, 25)}
    outer = "see " + quote(packed, safe="") + " end"
    assert all_secrets(outer) == {(4, 0, len(outer) - 4)}
    assert all_secrets("x p%61ssword%3Dabcdef1 y") == {(2, 0, 22)}
    assert all_secrets("PASSWORD: abc") == set()
    assert all_secrets("AKIA" + "B7" * 8) == {(0, 1, 20)}


def test_licenses_differ_by_wording(spark):
    texts = ["Some text.\nThis file is licensed under the Apache License, Version 2.0.\nMore.", "Licensed under CC BY-NC 4.0.",
             "Licensed under CC BY-SA 4.0.", "This work is licensed under the GNU General Public License, version 2.", "A licensed driver.", None]
    got = {(r.doc_id, r.license) for r in find_licenses(table(spark, texts)).collect()}
    assert got == {(0, "Apache-2.0"), (1, "CC-BY-NC-4.0"), (2, "CC-BY-SA-4.0"), (3, "GPL-2.0")}


def test_held_out_quality_and_language(spark, sf):
    docs, labels = spark.read.parquet(f"{sf}/documents.parquet"), spark.read.parquet(f"{sf}/labels.parquet")
    model = fit_quality(docs, labels.where("doc_id % 3 != 1"))
    rows = score_quality(docs.where("doc_id % 3 = 1"), model, ["doc_id"]).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
    names = fit_languages(docs.where("doc_id % 4 != 2"))
    rows = predict_languages(docs.where("doc_id % 4 = 2"), names, ["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_odd_rows_and_empty_tables(spark, odd, empty):
    labels = spark.createDataFrame([(4, 1), (5, 0), (6, 1), (None, 1), (2, None)], "doc_id long, quality int")
    bench = spark.createDataFrame([(1, None), (None, "the same row stands here two times over")], "item_id long, text string")
    for docs, n in ((odd, 8), (empty, 0)):
        model = fit_quality(docs, labels)
        assert score_quality(docs, model, ["doc_id"]).count() == n
        assert good_documents(docs, model).columns == docs.columns
        assert {r.lang_pred for r in predict_languages(docs, fit_languages(docs), ["doc_id"]).where("doc_id in (1, 2, 3)").collect()} <= {"und"}
        assert near_duplicates(docs).count() == n
        assert one_per_group(docs).count() == max(0, n - 1)
        assert drop_repeated_lines(docs).count() == n
        assert len(contaminated(docs, bench).collect()) == (1 if n else 0)
        assert without_leaks(docs, bench).count() == (n - 2 if n else 0)
        assert mix_sources(docs).count() == n
        assert mixed_documents(docs).where("taken = 0").count() == 0
        assert judge_quality(docs, labels, ["doc_id"]).count() == n
        assert scan_secrets(docs, ["doc_id"]).where("size(secrets) > 0").count() == 0
        assert remove_repeated_passages(docs).count() == n
        assert find_licenses(docs).count() == 0
    assert KINDS == ("assign", "access", "hex")

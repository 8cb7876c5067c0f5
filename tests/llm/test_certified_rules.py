"""Certified quality cutoffs: they take effect, and reject good texts no more often than promised."""

from __future__ import annotations

import numpy as np

from emberlake.llm.quality_rules import (COUNTS, ERROR, FALSE_REJECTION, LEVELS, STEPS, certified_cutoffs,
                                         certified_level, rule_path)


def test_promise_holds_over_many_samples():
    """Simulated texts with five measures; the true share of rejected good texts is known."""
    rng = np.random.default_rng(7)
    broken = certified = 0
    rate = 0.06
    for _ in range(400):
        cells = np.minimum(rng.geometric(rate, (5, 2400)) - 1, STEPS)
        paths = np.array([rule_path(np.bincount(c[:1200], minlength=STEPS + 1), FALSE_REJECTION) for c in cells])
        assert (np.diff(paths, axis=1) <= 0).all()
        hit = cells[:, 1200:, None] >= paths[:, None, :]
        first = np.where(hit.any(axis=0), np.arange(2 * LEVELS), 2 * LEVELS).min(axis=1)
        good = np.bincount(first, minlength=2 * LEVELS + 1)
        # Bad texts that the strictest level rejects make the strictest certified level win.
        level = certified_level(np.ones(2 * LEVELS + 1), good, FALSE_REJECTION, ERROR)
        if level is not None:
            certified += 1
            cut = paths[:, level]
            broken += 1 - np.prod(np.where(cut > STEPS, 1.0, 1 - (1 - rate) ** cut)) > FALSE_REJECTION
    assert certified > 100 and broken <= 400 * ERROR * 1.6


def test_junk_is_rejected_and_good_text_kept(spark):
    """Invented counts: 1,200 good texts, and bad ones full of symbols or capitals."""
    rows = []
    for i in range(2000):
        bad = i % 5 < 2
        symbols, capitals = (300, 20) if i % 5 == 0 else (0, 600) if bad else (i % 7, 10 + i % 9)
        rows.append((i, 100, 500, symbols, 0, 0, 5, capitals, 0 if bad else 1))
    counts = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", quality int")
    cutoffs = certified_cutoffs(counts)
    assert 0.06 < cutoffs[0, "symbols_per_word"] <= 3 and 0.036 < cutoffs[0, "capital_share"] <= 1.2
    assert {stratum for stratum, _ in cutoffs} == {0}
    assert not certified_cutoffs(counts.where("doc_id < 900")) and not certified_cutoffs(counts.limit(0))

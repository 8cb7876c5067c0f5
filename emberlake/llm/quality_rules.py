"""Quality rules whose cutoffs are certified on labelled documents."""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emberlake.llm.hashing import mix, split_lines, split_words, text_chunks, window_hashes
from emberlake.llm.tables import stored

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
# Each rule's measure grows with junk; cutoffs are tried in steps of its second number.
RULES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.05),
    "capital_share": ("try_divide(n_capitals, word_chars)", 0.02),
    "repeated_line_share": ("try_divide(n_dup_lines, n_lines)", 0.02),
    "repeated_word_share": ("try_divide(n_repeat_words, n_words)", 0.02),
    "word_length": ("try_divide(word_chars, n_words)", 0.25),
}
STEPS = 100
LEVELS = 20
STRATA = 3
FALSE_REJECTION = 0.01
ERROR = 0.05


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _counts(chunk) -> np.ndarray:
    """A row of COUNTS for each text of the chunk."""
    n, data = len(chunk), chunk.data
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    words = split_words(chunk, fold_case=False)
    n_words = np.diff(words.bounds)
    spaces = np.isin(data, np.frombuffer(b"\t\n\v\f\r ", np.uint8))
    chars = _per_text((data & 0xC0) != 0x80, chunk.bounds) - _per_text(spaces, chunk.bounds)

    owner = np.repeat(np.arange(n), n_words)
    windows = window_hashes(words.hashes, 3)
    inside = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.empty(0, np.int64)
    again = inside[_repeats(windows[inside] ^ salt[owner[inside]])]
    covered = np.zeros(len(owner), dtype=bool)
    for i in range(3):
        covered[again + i] = True

    lines = split_lines(chunk)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_owner = np.repeat(np.arange(n), np.diff(lines.bounds))
    keys = lines.hashes[has_word] ^ salt[line_owner[has_word]]
    first = np.ones(len(keys), dtype=bool)
    if len(keys):
        first[:] = False
        first[np.unique(keys, return_index=True)[1]] = True
    repeated = np.bincount(line_owner[has_word][~first], minlength=n)
    return np.stack([n_words, chars, _per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), chunk.bounds), repeated,
                     _per_text(covered, words.bounds), np.bincount(line_owner[has_word], minlength=n),
                     _per_text((data >= 65) & (data <= 90), chunk.bounds)], axis=1)


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the COUNTS of every whole text; null has none.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word that equal an
    earlier line, ``n_repeat_words`` words in three-word windows that the text holds twice or
    more, ``n_lines`` lines with a word, ``n_capitals`` letters A-Z.
    """
    data = docs.select(F.col("text").cast("string").alias("_text"), *keep)
    schema = StructType([*data.schema.fields[1:], *[StructField(c, LongType()) for c in COUNTS]])

    def run(batches):
        for batch in batches:
            rows = [_counts(c) for c in text_chunks(batch.column(0))]
            rows = np.vstack(rows) if rows else np.zeros((0, len(COUNTS)), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *[pa.array(c.astype(np.int64)) for c in rows.T]],
                                             [*batch.schema.names[1:], *COUNTS])

    return data.mapInArrow(run, schema)


def at_most(k: int, n: int, rate: float) -> float:
    """Exact probability of at most ``k`` events in ``n`` trials."""
    logs = [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(rate) + (n - i) * log(1 - rate)
            for i in range(k + 1)]
    return float(np.exp(logs).sum())


def _stratum() -> Column:
    """Texts of under 200 words, under 1,000 and longer ones have cutoffs of their own."""
    return F.when(F.col("n_words") < 200, 0).when(F.col("n_words") < 1000, 1).otherwise(2)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_path(good: np.ndarray, share: float) -> list[int]:
    """Cells from which a rule rejects, loosest first, given its histogram of good texts.

    The first half approaches the highest cell with a good text from above; the second lets the
    rule reject a growing part of them, up to ``share``.
    """
    above = np.append(np.cumsum(good[::-1])[::-1], 0)
    clear = int(np.flatnonzero(above == 0)[0])
    out = [round(STEPS + 1 - (STEPS + 1 - clear) * i / LEVELS) for i in range(1, LEVELS + 1)]
    return out + [int(np.flatnonzero(above <= share * above[0] * i / LEVELS)[0]) for i in range(1, LEVELS + 1)]


def certified_level(bad: np.ndarray, good: np.ndarray, false_rejection: float, error: float) -> int | None:
    """The certified level with the largest gap between rejected bad and good texts, if any.

    ``bad`` and ``good`` count texts by the first level that rejects them, with those that no
    level rejects at the end. Levels are tested in their order and end at the first that fails.
    """
    best, level = 0.0, None
    for i in range(len(good) - 1):
        lost = int(good[:i + 1].sum())
        if lost >= false_rejection * good.sum() or at_most(lost, int(good.sum()), false_rejection) > error:
            break
        gap = bad[:i + 1].sum() / max(bad.sum(), 1) - lost / good.sum()
        if gap > best:
            best, level = gap, i
    return level


def certified_cutoffs(counts: DataFrame, false_rejection: float = FALSE_REJECTION,
                      error: float = ERROR) -> dict[tuple[int, str], float]:
    """Cutoffs by stratum and rule, from labelled rows of ``text_counts`` with ``quality``.

    With probability ``1 - error`` over the labelled sample, the rules together reject at most
    a share ``false_rejection`` of the good texts of every stratum. Half of the labelled texts,
    by a hash of their id, set one path of cutoffs for all rules of a stratum, from loose to strict. The
    other half tests its levels in that order with the exact binomial distribution. The test
    ends at the first level that can't be certified, which needs no correction for the number of
    levels and rules; ``error`` is divided by the number of strata. A stratum needs about 410
    good texts in the testing half before any level can pass at the default limits.

    All labelled rows count; only their histograms reach the driver.
    """
    cells = F.array(*[F.least(F.lit(STEPS), F.floor(F.coalesce(F.expr(m), F.lit(0.0)) / step)).cast("int") for m, step in RULES.values()])
    labelled = (counts.where(~base_failed() & F.col("quality").isin(0, 1))
                .select(_stratum().alias("stratum"), "quality", cells.alias("cells"),
                        (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("tests")))
    good = np.zeros((STRATA, len(RULES), STEPS + 1), dtype=np.int64)
    for r in (labelled.where("not tests and quality = 1").select("stratum", F.posexplode("cells").alias("rule", "cell"))
              .groupBy("stratum", "rule", "cell").count().collect()):
        good[r["stratum"], r["rule"], r["cell"]] = r["count"]
    paths = [[rule_path(rule, false_rejection) for rule in stratum] for stratum in good]

    levels = F.get(F.lit(paths), F.col("stratum"))
    first = F.array_min(F.flatten(F.zip_with(levels, "cells", lambda path, cell: F.transform(
        path, lambda cutoff, i: F.when(cell >= cutoff, i).otherwise(F.lit(2 * LEVELS))))))
    seen = np.zeros((STRATA, 2, 2 * LEVELS + 1), dtype=np.int64)
    for r in labelled.where("tests").groupBy("stratum", "quality", first.alias("level")).count().collect():
        seen[r["stratum"], r["quality"], r["level"]] = r["count"]
    out = {}
    for stratum, (bad, fine) in enumerate(seen):
        level = certified_level(bad, fine, false_rejection, error / STRATA)
        if level is not None:
            out |= {(stratum, name): paths[stratum][i][level] * step for i, (name, (_, step)) in enumerate(RULES.items())
                    if paths[stratum][i][level] <= STEPS}
    return out


def judge_quality(docs: DataFrame, labels: DataFrame, keep: list[str], **limits) -> DataFrame:
    """The columns ``keep`` of ``docs``, their COUNTS, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id, quality``. A text is kept if it passes the fixed base rules and all
    certified cutoffs of its length. Null and empty texts fail the base rules.
    """
    counts = stored(text_counts(docs, list(dict.fromkeys(["doc_id", *keep]))), "text-counts")
    marks = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    cutoffs = certified_cutoffs(counts.join(marks, "doc_id"), **limits)
    rejected = F.lit(False)
    for (stratum, rule), cutoff in sorted(cutoffs.items()):
        rejected = rejected | ((_stratum() == stratum) & (F.expr(RULES[rule][0]) >= cutoff - 1e-9))
    passed = F.when(base_failed(), False).otherwise(~F.coalesce(rejected, F.lit(False)))
    return counts.select(*keep, *COUNTS, base_failed().alias("base_failed"), passed.alias("kept"))

"""Phrases whose words occur together far more often than apart.

Counts are kept in stripes: a prefix of up to three words has one associative counter of the
words that follow it. Merged stripes hold all that a phrase's score needs: its own count, those
of its parts, and that of its commonest extension.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.hashing import U64, mix, text_chunks, window_hashes
from emberlake.llm.tables import stored
from emberlake.llm.terms import Terms, byte_set, counted, name_hashes, split_terms

MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase is part of a longer one if that has at least this share (percent) of its occurrences.
SUBSUMED_PERCENT = 80
PHRASES = 2000
# The sieve is one bit array of this size, 16 MB, however many phrases there are. The fuller it gets,
# the more rare phrases pass it and are counted in vain.
SIEVE_BITS = 1 << 27
# A stripe is cut into so many parts by its next words, so that the counters of "the" spread over tasks.
SEGMENTS = 16
# Hashes, and counts of next words, that a task gathers before it adds them up.
HELD_HASHES = 1 << 20
HELD_COUNTS = 800_000

_COLUMNS = ["lang", "prefix", "segment", "next", "n"]
_ENDS_PIECE = byte_set(".,;:!?\n\v\f\r")
_IS_WORD = ~(_ENDS_PIECE | byte_set(" \t"))


def _words(chunk, languages: np.ndarray) -> tuple[Terms, np.ndarray, np.ndarray]:
    """Words, their hashes within their language, and whether each goes on to the next in its piece."""
    terms = split_terms(chunk, _IS_WORD)
    pieces = np.cumsum(_ENDS_PIECE[terms.data])[terms.starts] if len(terms.starts) else terms.starts
    goes_on = (pieces[1:] == pieces[:-1]) & (terms.texts[1:] == terms.texts[:-1])
    return terms, mix(terms.hashes ^ languages[terms.texts]), goes_on


def _grams(words: np.ndarray, goes_on: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size up to ``most``: the hash of that many words from each place, and whether one piece has them all."""
    together = np.ones(len(words), dtype=bool)
    for size in range(1, most + 1):
        yield size, window_hashes(words, size) if size > 1 else words, together
        together = together[:-1] & goes_on[size - 1:]


def _passes(grams: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    slots = grams & U64(len(sieve) * 8 - 1)
    return (sieve[slots >> U64(3)] >> (slots & U64(7)).astype(np.uint8)) & 1 == 1


def _frequent_grams(texts: DataFrame, sizes: range, least: int, bits: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """A bit array that has the hash of every phrase of ``sizes`` words with ``least`` occurrences.

    With ``pairs``, only phrases whose neighbouring words pass that sieve are counted, for no others can be frequent.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def run(batches):
        held, size = [], 0

        def handed_on():
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

        for batch in batches:
            codes, _, hashes = name_hashes(batch.column(0))
            for chunk in text_chunks(batch.column(1)):
                _, words, goes_on = _words(chunk, hashes[codes[chunk.first:chunk.first + len(chunk)]])
                if shared.value is not None:
                    goes_on &= _passes(window_hashes(words, 2), shared.value)
                held += [grams[together] for n, grams, together in _grams(words, goes_on, sizes.stop - 1) if n in sizes]
                size += sum(map(len, held[-len(sizes):]))
                if size >= HELD_HASHES:
                    yield handed_on()
                    held, size = [], 0
        if size:
            yield handed_on()

    slot = F.pmod("gram", F.lit(bits)) + 1
    rows = (texts.mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    sieve = np.zeros(bits // 8, dtype=np.uint8)
    for part, held in rows:
        sieve[(part - 1) * len(held):part * len(held)] = np.frombuffer(held, dtype=np.uint8)
    return sieve


def _counted_grams(terms: Terms, words: np.ndarray, goes_on: np.ndarray, sieve: np.ndarray, most: int):
    """Prefix, next word, its segment, first place and count of each of a chunk's phrases that pass the sieve.

    A next word of '' stands for all occurrences of the prefix, however it goes on.
    """
    for size, grams, together in _grams(words, goes_on, most):
        at = np.flatnonzero(together & _passes(grams, sieve))
        first, count = counted(grams[at])
        at = at[first]
        if size == 1:
            yield terms.strings(at), pa.array([""] * len(at), pa.string()), np.zeros(len(at), np.int64), at, count
            continue
        last = at + size - 1
        prefix = pc.binary_join_element_wise(*[terms.strings(at + i) for i in range(size - 1)], " ")
        yield prefix, terms.strings(last), (terms.hashes[last] % U64(SEGMENTS)).astype(np.int64), at, count


def _added_up(counts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(counts).group_by(_COLUMNS[:4], use_threads=False).aggregate([("n", "sum")]).rename_columns(_COLUMNS)


def _stripes(texts: DataFrame, sieve: np.ndarray, most: int) -> DataFrame:
    """Partial counters ``lang, prefix, segment, next, n`` of each task's texts; prefix '' counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(sieve)

    def stripes(counts: pa.Table):
        return (counts.group_by(_COLUMNS[:3], use_threads=False).aggregate([("next", "list"), ("n", "list")])
                .rename_columns(_COLUMNS).to_batches(10_000))

    def run(batches):
        held, size = [], 0
        for batch in batches:
            codes, langs, hashes = name_hashes(batch.column(0))
            for chunk in text_chunks(batch.column(1), 1 << 19, 1 << 20):
                of_text = codes[chunk.first:chunk.first + len(chunk)]
                terms, words, goes_on = _words(chunk, hashes[of_text])
                if not len(words):
                    continue
                at, count = counted(of_text[terms.texts])
                blank = pa.array([""] * len(at), pa.string())
                for prefix, following, segment, at, count in [(blank, blank, np.zeros(len(at), np.int64), at, count),
                                                              *_counted_grams(terms, words, goes_on, shared.value, most)]:
                    held.append(pa.Table.from_arrays([langs.take(pa.array(of_text[terms.texts[at]])), prefix, pa.array(segment),
                                                      following, pa.array(count)], _COLUMNS))
                    size += len(at)
                if size >= HELD_COUNTS:
                    held = [_added_up(held)]
                    size = held[0].num_rows
                    if 2 * size >= HELD_COUNTS:
                        yield from stripes(held[0])
                        held, size = [], 0
        if held:
            yield from stripes(_added_up(held))

    return texts.mapInArrow(run, "lang string, prefix string, segment long, next array<string>, n array<long>")


def _merged(stripes: DataFrame, least: int) -> DataFrame:
    """``lang, prefix, next, n``: the stripes of each prefix added up, without next words below ``least``.

    Stripes of a prefix arrive one after the other in sorted partitions; a task holds the last one's
    counter until the next begins.
    """
    def frequent(counts: pa.Table):
        wanted = pc.or_(pc.greater_equal(counts["n"], least), pc.equal(counts["prefix"], ""))
        return counts.filter(wanted).select(["lang", "prefix", "next", "n"]).to_batches()

    def run(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pc.list_parent_indices(batch.column(3))
            held.append(pa.Table.from_arrays([*[batch.column(i).take(rows) for i in range(3)],
                                              pc.list_flatten(batch.column(3)), pc.list_flatten(batch.column(4))], _COLUMNS))
            counts = _added_up(held)
            last = reduce(pc.and_, [pc.equal(counts[c], batch[c][-1]) for c in _COLUMNS[:3]])
            yield from frequent(counts.filter(pc.invert(last)))
            held = [counts.filter(last)]
        for counts in held:
            yield from frequent(counts)

    return (stripes.repartition(*_COLUMNS[:3]).sortWithinPartitions(*_COLUMNS[:3])
            .mapInArrow(run, "lang string, prefix string, next string, n long"))


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(20,0)")


def _commonest(phrases: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language; each of many slices is cut first."""
    best = [F.desc("score"), F.desc("a"), "phrase"]
    sliced = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    return (phrases.withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= most))


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT,
                 subsumed_percent: int = SUBSUMED_PERCENT, most: int = PHRASES, sieve_bits: int = SIEVE_BITS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` firmest phrases of each language.

    Words are runs of anything but blanks and tabs, with A-Z in lower case; phrases have two to
    ``most_words`` of them and don't cross ``. , ; : ! ?`` or a line end. ``a`` is how often the
    phrase occurs (at least ``least`` times), ``l`` and ``r`` how often its two parts do where it
    falls apart most easily, ``n`` the number of all words of the language. ``score`` is twice
    ``a`` over ``l + r``, in millionths. A phrase that mostly occurs inside a longer one is left out.

    A first pass finds frequent words and pairs by hash, a second one the longer phrases among
    those made of such pairs; only what they let through is counted by its words. Rows without a language count as ``und``. Null and empty texts have no
    words; repeated rows count as often as they stand there. Very long texts are counted whole.
    Ties in score go to the commoner phrase, then to the first in the order of UTF-8 bytes.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sieve = _frequent_grams(texts, range(1, 3), least, sieve_bits)
    if most_words > 2:
        sieve |= _frequent_grams(texts, range(3, most_words + 1), least, sieve_bits, sieve)
    counts = stored(_merged(_stripes(texts, sieve, most_words), least), "phrase-counts")
    phrases = counts.where("prefix != ''").select(
        "lang", F.when(F.col("next") == "", F.col("prefix")).otherwise(F.concat_ws(" ", "prefix", "next")).alias("phrase"),
        "prefix", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    longer = phrases.where(F.size(words) > 2)
    extended = longer.select("lang", F.col("prefix").alias("phrase"), F.lit(None).cast("long").alias("a"), F.col("a").alias("longer")).union(
        longer.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.lit(None).cast("long"), "a"))
    alone = (phrases.where(F.size(words) > 1).select("lang", "phrase", "a", F.lit(None).cast("long").alias("longer")).union(extended)
             .groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
             .where(F.col("a").isNotNull() & (F.col("longer").isNull() | (100 * _exact("longer") < subsumed_percent * _exact("a")))))
    cuts = (alone.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"),
                    F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("right")))
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
              .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    totals = counts.where("prefix = ''").select("lang", "n")
    return _commonest(scored, most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

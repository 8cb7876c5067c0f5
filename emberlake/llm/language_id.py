"""Language identification: known words first, shorter and shorter character n-grams else."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from emberlake.llm.hashing import RollingHash, text_chunks

GRAMS = (4, 3, 2, 1)
MOST_EXAMPLES = 20_000
MOST_TERMS = 50_000
UNKNOWN = "und"

_NOT_LETTER = r"[^\p{L}\p{M}]+"


def letter_words(text):
    """Words of letters in lower case; anything else separates them."""
    return F.array_remove(F.split(F.lower(text), _NOT_LETTER), "")


def _term_counts(examples: DataFrame, most_terms: int) -> DataFrame:
    """``size, term, lang, n``: words (size 0) and n-grams by language, the commonest of each size."""
    words = (examples.select("lang", F.explode(letter_words(F.col("text"))).alias("word"))
             .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    framed = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = [words.select("lang", "n", F.lit(size).alias("size"), F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(framed) - size + 1)),
        lambda i: F.substring(framed, i, F.lit(size)))).alias("term")) for size in GRAMS]
    out = words.where("n > 2").select("lang", "n", F.lit(0).alias("size"), framed.alias("term"))
    for g in grams:
        out = out.union(g.select("lang", "n", "size", "term"))
    counts = out.groupBy("size", "term", "lang").agg(F.sum("n").alias("n"))
    common = [counts.where(F.col("size") == size).groupBy("size", "term").agg(F.sum("n").alias("all"))
              .orderBy(F.desc("all"), "term").limit(most_terms).select("size", "term") for size in (0, *GRAMS)]
    chosen = common[0]
    for c in common[1:]:
        chosen = chosen.union(c)
    return counts.join(chosen, ["size", "term"])


def _term_hash(term: str) -> int:
    raw = np.frombuffer(term.encode(), dtype=np.uint8)
    return int(RollingHash(raw).slices(np.array([0]), np.array([len(raw)]))[0])


@dataclass
class LanguageModel:
    """Log frequencies by language of words and n-grams, each sorted by term hash."""

    langs: list[str]
    prior: np.ndarray
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def lookup(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known terms, and the rows of those."""
        keys, rows = self.tables[size]
        if not len(keys):
            return np.zeros(len(hashes), dtype=bool), rows[:0]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, rows[at[known]]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of log scores for each word: its own if it is known, else the mean of its
        longest known n-grams, else nothing for any language."""
        out = np.zeros((len(words), len(self.langs)))
        if not words:
            return out
        framed = [f"^{w}$".encode() for w in words]
        data = np.frombuffer(b"".join(framed), dtype=np.uint8)
        ends = np.cumsum([len(f) for f in framed])
        starts = ends - np.array([len(f) for f in framed])
        roll = RollingHash(data)
        known, rows = self.lookup(0, roll.slices(starts, ends))
        out[known] = rows
        open_words = ~known
        # Characters begin at every byte that doesn't continue one.
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        owner = np.searchsorted(ends, chars, side="right")
        for size in GRAMS:
            if not open_words.any():
                break
            lo = np.arange(max(0, len(chars) - size))
            lo = lo[open_words[owner[lo]] & (owner[lo] == owner[lo + size - 1])]
            known, rows = self.lookup(size, roll.slices(chars[lo], chars[lo + size]))
            word = owner[lo[known]]
            n = np.bincount(word, minlength=len(words))
            for i in range(len(self.langs)):
                total = np.bincount(word, weights=rows[:, i], minlength=len(words))
                out[:, i] += np.where(n > 0, total / np.maximum(n, 1), 0.0)
            open_words &= n == 0
        return out


def fit_languages(examples: DataFrame, most_examples: int = MOST_EXAMPLES,
                  most_terms: int = MOST_TERMS) -> LanguageModel:
    """Learns from rows ``doc_id, text, lang``; rows without text or language are ignored.

    At most ``most_examples`` rows are used, those with the smallest hashes of their id. Terms
    are counted on the executors, and the ``most_terms`` commonest words and n-grams of each
    length make the model.
    """
    rows = examples.where("text is not null and lang is not null")
    order = F.xxhash64("doc_id")
    last = rows.select(order.alias("h")).orderBy("h").limit(most_examples).agg(F.max("h")).first()[0]
    if last is None:
        empty = (np.empty(0, np.uint64), np.zeros((0, 0)))
        return LanguageModel([], np.zeros(0), {size: empty for size in (0, *GRAMS)})
    chosen = rows.where(order <= last).select("text", F.col("lang").cast("string").alias("lang"))
    shares = dict(chosen.groupBy("lang").count().toArrow().to_pandas().itertuples(index=False))
    langs = sorted(shares)
    got = _term_counts(chosen, most_terms).toArrow().to_pandas()
    tables = {}
    for size in (0, *GRAMS):
        counts = got[got["size"] == size].pivot_table(index="term", columns="lang", values="n", fill_value=0)
        counts = counts.reindex(columns=langs, fill_value=0)
        keys = np.array([_term_hash(t) for t in counts.index], dtype=np.uint64)
        values = counts.to_numpy(dtype=float).reshape(-1, len(langs)) + 0.5
        order_ = np.argsort(keys)
        tables[size] = keys[order_], np.log(values / values.sum(axis=0))[order_] if len(keys) else values
    return LanguageModel(langs, np.log(np.array([shares[x] for x in langs]) / sum(shares.values())), tables)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, ``lang_pred`` and ``score`` (0 to 1).

    Every word of the text counts. ``score`` is the winner's share of the mean likelihood per
    word, so it doesn't saturate with length. Texts that are null or have no letter, and all
    texts of a model without languages, get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    data = docs.select(F.col("text").cast("string").alias("_text"), *keep)
    schema = StructType([*data.schema.fields[1:], StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches):
        import regex
        letters = regex.compile(r"\p{M}*+\p{L}[\p{L}\p{M}]*")
        m = shared.value
        for batch in batches:
            names, scores = [], []
            for chunk in text_chunks(batch.column(0)):
                found = [letters.findall(chunk.text(i).lower()) for i in range(len(chunk))]
                sizes = np.array([len(f) for f in found])
                if not m.langs or not sizes.sum():
                    names += [UNKNOWN] * len(chunk)
                    scores += [0.0] * len(chunk)
                    continue
                distinct, which = np.unique(np.array([w for f in found for w in f], dtype=object), return_inverse=True)
                sums = np.zeros((len(chunk), len(m.langs)))
                np.add.at(sums, np.repeat(np.arange(len(chunk)), sizes), m.word_scores(distinct.tolist())[which])
                total = sums + m.prior
                mean = total / np.maximum(sizes, 1)[:, None]
                share = np.exp(mean - mean.max(axis=1, keepdims=True))
                best = total.argmax(axis=1)
                top = share[np.arange(len(chunk)), best] / share.sum(axis=1)
                names += [m.langs[b] if n else UNKNOWN for b, n in zip(best, sizes)]
                scores += np.where(sizes > 0, top, 0.0).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names[1:], "lang_pred", "score"])

    return data.mapInArrow(run, schema)

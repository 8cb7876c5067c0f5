"""Benchmark passages in documents: windows around shared shingles, exact similarity.

Every step is a DataFrame operation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.tables import free_names

WORDS = 5
SIMILARITY = 0.75
SHINGLES_PER_PASS = 200_000


def words_of(text: Column) -> Column:
    """Words in lower case; none for null and blank texts."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def _shingles(words: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position that has so many left."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                       lambda i: F.xxhash64(F.slice(words, i, size)))


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_hash, item_id, first_word, n_words, similarity`` for each leak.

    A document leaks an item when a window as long as the item has a similarity of at least
    ``similarity``: shared over united ``words``-word shingles, each weighted by how often it
    occurs. The best window is reported for each document and item.

    Windows are looked at where the document has a shingle of the item at the item's own
    place, and where they begin with such a shingle. One of these is the best of all: a window
    that begins with another shingle loses nothing when it moves on by a word. Shingles of the
    items are broadcast in passes of bounded size, so texts are never shuffled.

    Null, empty and short texts (under ``words`` words) leak nothing, and such items are not
    searched: they are too short to tell a leak. Rows equal in id and text give one result;
    ``docs`` without an id are reported with a null id.
    """
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), words_of(F.col("text").cast("string")).alias("words"))
             .where(F.size("words") >= words).dropDuplicates(["item_id", "words"])
             .withColumn("item", F.xxhash64("item_id", "words")).withColumn("n_words", F.size("words")))
    items = items.select("item", "item_id", "n_words", _shingles(F.col("words"), words).alias("known")).checkpoint()
    parts = items.select("item", "n_words", F.posexplode("known").alias("place", "shingle")).checkpoint()
    passes = -(-parts.count() // SHINGLES_PER_PASS) or 1

    text = F.col("text").cast("string")
    doc = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), words_of(text).alias("all"))
    each = doc.select("doc_id", "text_hash", "all", F.posexplode(_shingles(F.col("all"), words)).alias("at", "shingle"))
    starts = F.array(*[F.greatest(F.lit(0), F.least(at, F.size("all") - F.col("n_words"))) for at in (F.col("at") - F.col("place"), F.col("at"))])
    pair = ["doc_id", "text_hash", "n_words", "first_word", "item"]
    found = [each.join(F.broadcast(parts.where(F.pmod(F.xxhash64("shingle"), F.lit(passes)) == i)), "shingle")
             .select("*", F.explode(F.array_distinct(starts)).alias("first_word"))
             .select(*pair, F.slice("all", F.col("first_word") + 1, F.col("n_words")).alias("words")) for i in range(passes)]
    windows = reduce(DataFrame.union, found).distinct().checkpoint()
    windows = windows.select(*pair, _shingles(F.col("words"), words).alias("seen")).join(items.select("item", "known"), "item")

    # Shingles that only one side has bound the similarity from above.
    shared = F.least(F.size("known") - F.size(F.array_except("known", "seen")), F.size("seen") - F.size(F.array_except("seen", "known")))
    texts = windows.where(shared / (F.size("known") + F.size("seen") - shared) >= similarity).checkpoint()
    counts = (texts.select(*pair, F.explode("seen").alias("s"), F.lit(1).alias("x"), F.lit(0).alias("y"))
              .union(texts.select(*pair, F.explode("known"), F.lit(0), F.lit(1)))
              .groupBy(*pair, "s").agg(F.sum("x").alias("x"), F.sum("y").alias("y")))
    judged = (counts.groupBy(*pair).agg((F.sum(F.least("x", "y")) / F.sum(F.greatest("x", "y"))).alias("similarity"))
              .where(F.col("similarity") >= similarity).join(items.select("item", "item_id"), "item"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("f"), "n_words")).alias("b")
    return (judged.groupBy("doc_id", "text_hash", "item_id").agg(best)
            .select("doc_id", "text_hash", "item_id", (-F.col("b.f")).alias("first_word"), "b.n_words", "b.similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that ``contaminated`` reports."""
    doc_id, text_hash = free_names(docs, "_id", "_hash")
    leaks = (contaminated(docs, benchmark, **options)
             .select(F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash)).distinct())
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id))
            & (F.xxhash64(F.col("text").cast("string")) == F.col(text_hash)))
    return docs.join(leaks, same, "left_anti")

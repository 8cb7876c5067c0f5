"""Near-equal lines across documents: shared word pairs, word parities, edit similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.buckets import linked_groups
from emberlake.llm.hashing import Chunk, Words, mix, sequence_hashes, split_plain_words, text_chunks
from emberlake.llm.tables import all_columns, free_names, stored

LEAST_WORDS = 5
EDIT_SIMILARITY = 0.85
_PARITIES = ("a", "b", "c", "d")
# Shares such as 1 - 0.9 fall just short of the number meant.
_ROUNDING = 1e-9


def _line_starts(chunk: Chunk, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and end of each line with words, and the text that each word is in."""
    doc = np.repeat(np.arange(len(chunk)), np.diff(words.bounds))
    line = np.searchsorted(np.flatnonzero(chunk.data == 10), words.starts)
    first = np.ones(len(doc), dtype=bool)
    first[1:] = (doc[1:] != doc[:-1]) | (line[1:] != line[:-1])
    starts = np.flatnonzero(first)
    return starts, np.append(starts, len(doc))[1:], doc


def word_parities(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """256 bits for each run of word hashes that begins at ``starts``, in four numbers.

    A bit tells whether an odd number of words falls on it, so adding or removing a word turns
    one bit, and replacing one turns two at most.
    """
    if not len(starts):
        return [np.empty(0, dtype=np.int64)] * len(_PARITIES)
    bit = np.uint64(1) << (hashes & np.uint64(63))
    part = (hashes >> np.uint64(6)) & np.uint64(3)
    return [np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), starts).view(np.int64)
            for i in range(len(_PARITIES))]


def line_profiles(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, text_hash, line_no, digest, sign`` of each line with enough words.

    ``digest`` is equal for lines with the same words, whatever their case and punctuation; ``sign`` has their number and parities. Lines are numbered from 0 as
    ``split`` at line feeds gives them.
    """
    names = ["n", *_PARITIES]

    def run(batches):
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                words = split_plain_words(chunk)
                starts, ends, doc = _line_starts(chunk, words)
                feeds = np.flatnonzero(chunk.data == 10)
                line = np.searchsorted(feeds, words.starts[starts]) - np.searchsorted(feeds, chunk.bounds[doc[starts]])
                digest = sequence_hashes(words.hashes, starts, ends).astype(np.int64)
                keep = np.flatnonzero(ends - starts >= least_words)
                rows = pa.array(chunk.first + doc[starts[keep]])
                sign = [(ends - starts).astype(np.int32), *word_parities(words.hashes, starts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(line[keep].astype(np.int32)), pa.array(digest[keep]),
                     pa.StructArray.from_arrays([pa.array(x[keep]) for x in sign], names)],
                    ["doc_id", "text_hash", "line_no", "digest", "sign"])

    sign = "struct<n: int, " + ", ".join(f"{p}: long" for p in _PARITIES) + ">"
    return docs.select("doc_id", "text_hash", "text").mapInArrow(
        run, f"doc_id long, text_hash long, line_no int, digest long, sign {sign}")


def line_buckets(docs: DataFrame, similarity: float = EDIT_SIMILARITY) -> DataFrame:
    """``bucket, node``: word pairs of each line, such that similar lines share one at least.

    Replacing or removing a word breaks two pairs of neighbouring words at most, adding one
    breaks one. With all pairs in one fixed order, the first pair that two lines share has only
    broken ones before it, so each line needs one more than can break. Long words come first
    in that order, as they are rare. A line can come several times.
    """
    def most(n):
        return np.floor(n * (1 - similarity) + _ROUNDING).astype(np.int64)

    def run(batches):
        for batch in batches:
            seen = np.empty(0, dtype=np.uint64)
            for chunk in text_chunks(batch.column(0)):
                words = split_plain_words(chunk)
                starts, ends, _ = _line_starts(chunk, words)
                digest = sequence_hashes(words.hashes, starts, ends)
                sizes = ends - starts
                # A longer partner may differ in one word more, but then one is an added one.
                needed = np.maximum(2 * most(sizes), 2 * most(sizes + 1) - 1) + 1
                fresh = np.zeros(len(starts), dtype=bool)
                fresh[np.unique(digest, return_index=True)[1]] = True
                fresh &= (most(sizes + 1) > 0) & ~np.isin(digest, seen)
                seen = np.append(seen, digest[fresh])
                line = np.repeat(np.arange(len(starts)), sizes)
                inner = fresh[line]
                inner[ends - 1] = False
                at = np.flatnonzero(inner)
                length = words.ends - words.starts
                rare = np.uint64(0xFFFF) - np.minimum(length[at] + length[at + 1], 0xFFFF).astype(np.uint64)
                pair = mix(words.hashes[at] + np.uint64(3) * words.hashes[at + 1])
                pair = (rare << np.uint64(48)) | (pair >> np.uint64(16))
                line = line[at]
                order = np.lexsort((pair, line))
                pair = pair[order]
                place = np.arange(len(line)) - np.searchsorted(line, line)
                keep = place < needed[line]
                keep[1:] &= (pair[1:] != pair[:-1]) | (line[1:] != line[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair[keep].view(np.int64)), pa.array(digest[line[keep]].view(np.int64))], ["bucket", "node"])

    return docs.select("text").mapInArrow(run, "bucket long, node long")


def word_codes(lines: DataFrame) -> DataFrame:
    """``node, full``: each line with one character per word, for edit distances in words."""
    def run(batches):
        for batch in batches:
            out = []
            for chunk in text_chunks(batch.column(1)):
                words = split_plain_words(chunk)
                codes = (words.hashes % np.uint64(0xF0000) + np.uint64(0x10000)).astype("<u4")
                out += [codes[lo:hi].tobytes().decode("utf-32-le") for lo, hi in zip(words.bounds[:-1], words.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], ["node", "full"])

    return lines.mapInArrow(run, "node long, full string")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS,
                   similarity: float = EDIT_SIMILARITY) -> DataFrame:
    """``doc_id, text_hash, removed`` of documents with lines that repeat others.

    ``removed`` lists the numbers (from 0) of lines to drop. Lines are equal when their words
    are, and linked when the share of words to edit is at most ``1 - similarity``, which must
    not be over 0.3: all such pairs are found. Of each connected group the first
    line stays, by document id, text and line number. Lines with fewer than ``least_words``
    words are left alone: such headings and tables cells repeat without being copies.

    Null and blank texts have no lines. Rows equal in id and text get equal results. Equal
    lines are counted before anything else, so a line of any frequency is one row in the
    comparison.
    """
    if similarity < 0.7:
        raise ValueError("lines under a similarity of 0.7 need not share a pair of words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
                       F.col("text").cast("string").alias("text"))
    lines = stored(line_profiles(docs, least_words), "lines")
    place = F.struct("doc_id", "text_hash", "line_no")
    nodes = stored(lines.groupBy("digest", "sign").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                   .withColumnRenamed("digest", "node"), "distinct-lines")

    def most(n: Column, m: Column) -> Column:
        return F.floor(F.greatest(n, m) * (1 - similarity) + _ROUNDING).cast("int")

    def near(s: str, t: str) -> Column:
        n, m = F.col(s)["n"], F.col(t)["n"]
        turned = sum(F.bit_count(F.col(s)[p].bitwiseXOR(F.col(t)[p])) for p in _PARITIES)
        return (F.abs(n - m) <= most(n, m)) & (turned <= 2 * most(n, m) - F.abs(n - m))

    def details(wanted: DataFrame) -> DataFrame:
        found = (nodes.join(wanted, "node").select("node", "first.*").groupBy("doc_id", "text_hash")
                 .agg(F.collect_list(F.struct("node", "line_no")).alias("lines")))
        same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (docs["text_hash"] == found["text_hash"])
        texts = docs.join(found, same).select(F.split("text", "\n").alias("all"), F.explode("lines").alias("l"))
        return word_codes(texts.select("l.node", F.get("all", F.col("l.line_no")).alias("line"))).dropDuplicates(["node"])

    def linked(x: str, y: str) -> Column:
        return F.call_function("levenshtein", F.col(x), F.col(y), most(F.length(x), F.length(y))) >= 0

    groups = linked_groups(line_buckets(docs, similarity), nodes.select("node", "sign"), near, details, linked)
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = placed.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("all")).where("all > 1")
    repeats = placed.join(kept, "component").select(F.col("node").alias("digest"), "kept")
    return (lines.join(repeats, "digest").where(~place.eqNullSafe(F.col("kept")))
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line_no")).alias("removed")))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` finds taken out of ``text``.

    Documents without such lines stay as they are; one that loses all its lines goes.
    """
    doc_id, text_hash, removed = free_names(docs, "_id", "_hash", "_removed")
    found = repeated_lines(docs, **options).select(
        F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash), F.col("removed").alias(removed))
    text = F.col("text").cast("string")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id)) & (F.xxhash64(text) == F.col(text_hash))
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(removed, i))
    cleaned = F.when(F.col(removed).isNull(), text).otherwise(F.array_join(left, "\n"))
    return (docs.join(found, same, "left").withColumn("text", cleaned)
            .where(F.col(removed).isNull() | (F.trim("text") != "")).select(*all_columns(docs)))

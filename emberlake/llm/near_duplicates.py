"""Near-duplicate documents: MinHash banding, full-set confirmation, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.buckets import linked_groups
from emberlake.llm.hashing import U64, mix, shingle_set, split_words, text_chunks, window_hashes
from emberlake.llm.tables import all_columns, free_names, stored

WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
ROWS = 4
# Signatures hold four bits of each of 512 minima. Of these, links at 75 % similarity differ in
# 120 on average (standard deviation 9.6); pairs that differ in more than 165 can't be links in
# practice, and pairs at 50 % similarity differ in 240.
SIGNATURE_MINIMA = 512
SIGNATURE_RADIUS = 165

_rng = np.random.Generator(np.random.PCG64(7))
_FACTORS = _rng.integers(0, 2**32, SIGNATURE_MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, SIGNATURE_MINIMA, dtype=np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function ``f * x + s`` over the set."""
    low = (shingles >> U64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(low), 512):
        hashed = _FACTORS[:, None] * low[None, at:at + 512]
        hashed += _SHIFTS[:, None]
        np.minimum(out, hashed.min(axis=1), out=out)
    return out


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for chunk in text_chunks(column):
        found = split_words(chunk)
        windows = window_hashes(found.hashes, words)
        for lo, hi in zip(found.bounds[:-1], found.bounds[1:]):
            yield shingle_set(found.hashes[lo:hi], windows[lo:max(lo, hi - words + 1)], words)


def _digest(shingles: np.ndarray) -> int:
    """One number for the whole set; equal sets, however the words lie, have equal ones."""
    return int(mix(shingles + U64(1)).sum(dtype=np.uint64).astype(np.int64))


def shingle_profiles(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, bands, sign`` per row of ``docs``.

    ``node`` stands for the text's shingle set and is null where there is none. ``sign`` has four
    numbers for each 64 minima, one for each of their bits that it keeps.
    """
    def run(batches):
        weights = U64(1) << np.arange(64, dtype=np.uint64)
        for batch in batches:
            sizes, nodes, bands, signs = [], [], [], []
            for s in _sets(batch.column(2), words):
                sizes.append(len(s))
                if not len(s):
                    nodes.append(None)
                    bands.append(None)
                    signs.append(None)
                    continue
                m = minima(s).astype(np.uint64)
                keys = np.arange(1, BANDS + 1, dtype=np.uint64)
                for row in m[:BANDS * ROWS].reshape(BANDS, ROWS).T:
                    keys = mix(keys ^ (row + (keys << U64(32))))
                planes = (mix(m).reshape(-1, 1, 64) >> np.arange(60, 64, dtype=np.uint64).reshape(1, 4, 1)) & U64(1)
                nodes.append(_digest(s))
                bands.append(keys.astype(np.int64))
                signs.append((planes * weights).sum(axis=2, dtype=np.uint64).astype(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signs, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "node", "bands", "sign"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text), text).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, node long, bands array<long>, sign array<long>")


def _full_sets(named: DataFrame, words: int) -> DataFrame:
    """``node, full`` for rows ``node, text`` whose text has that node's set.

    Shingles keep 32 bits here, enough to tell those of two documents apart.
    """
    def run(batches):
        for batch in batches:
            nodes, sets = [], []
            for node, s in zip(batch.column(0).to_pylist(), _sets(batch.column(1), words)):
                if len(s) and _digest(s) == node:
                    nodes.append(node)
                    sets.append((s >> U64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int32()))], ["node", "full"])

    return named.mapInArrow(run, "node long, full array<int>").dropDuplicates(["node"])


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_hash, group`` per row of ``docs``.

    Two documents are linked when their sets of distinct ``words``-word shingles (letters
    A-Z in either case) share at least ``percent`` % of their union. ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the document that has it. ``group``
    is a number for the component itself, null for documents that can't be linked.

    Equal sets are one node from the start, so exact copies cost one row each. Nodes that
    agree in a band of minima share a bucket (at 75 % similarity a pair misses all 32
    buckets once in 200,000 pairs), signatures drop chance meetings, and links are
    confirmed on the full sets, which only documents with candidates build again.

    Null, empty and blank texts have no shingles and are linked with nothing. Rows without
    an id are linked with nothing and kept. Repeated rows get equal results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(shingle_profiles(docs, words), "shingle-profiles")
    nodes = stored(profiles.where("doc_id is not null and node is not null")
                   .groupBy("node", "bands", "sign").agg(F.min("doc_id").alias("doc_id")), "shingle-sets")
    entries = nodes.select("node", F.explode("bands").alias("bucket"))

    def near(s: str, t: str) -> Column:
        differ = [F.get(s, F.lit(i)).bitwiseXOR(F.get(t, F.lit(i))) for i in range(SIGNATURE_MINIMA // 16)]
        minima = [reduce(lambda x, y: x.bitwiseOR(y), differ[i:i + 4]) for i in range(0, len(differ), 4)]
        return reduce(lambda x, y: x + y, [F.bit_count(m) for m in minima]) <= SIGNATURE_RADIUS

    def details(wanted: DataFrame) -> DataFrame:
        named = nodes.select("node", "doc_id").join(wanted, "node")
        return _full_sets(docs.join(named, "doc_id").select("node", "text"), words)

    def linked(x: str, y: str) -> Column:
        both = F.size(F.array_intersect(x, y)).cast("long")
        return 100 * both >= percent * (F.size(x) + F.size(y) - both)

    groups = linked_groups(entries, nodes.select("node", "sign"), near, details, linked)
    named = nodes.select("node", "doc_id").join(groups, "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = (nodes.select("node", F.col("doc_id").alias("first")).join(groups, "node", "left").join(smallest, "component", "left")
              .select("node", F.coalesce("component", "node").alias("group"), F.coalesce("component_id", "first").alias("component_id")))
    named = F.col("doc_id").isNotNull()
    return (profiles.join(placed, "node", "left")
            .select("doc_id", "n_shingles", F.when(named, F.coalesce("component_id", "doc_id")).alias("component_id"),
                    "text_hash", F.when(named, F.col("group")).alias("group"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                    "text_hash", "group"))


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: each group keeps the one of smallest id.

    Repeated rows are kept once. Rows without an id or without words stay, for they can't be
    linked.
    """
    doc_id, text_hash = free_names(docs, "_id", "_hash")
    firsts = (near_duplicates(docs, **options).where("group is not null").groupBy("group")
              .agg(F.min(F.struct("doc_id", "text_hash")).alias("k"))
              .select(F.col("k.doc_id").alias(doc_id), F.col("k.text_hash").alias(text_hash)))
    text = F.col("text").cast("string")
    alone = F.col("doc_id").isNull() | ~F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    same = (F.col("doc_id").cast("long") == F.col(doc_id)) & (F.xxhash64(text) == F.col(text_hash))
    return docs.where(~alone).join(firsts, same).dropDuplicates([doc_id, text_hash]).select(*all_columns(docs)).union(docs.where(alone))

"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.hashing import U64, RollingHash, mix, text_chunks
from emberlake.llm.tables import stored

LENGTH = 400
BLOCK = 16


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, length: int):
    """Runs of start positions whose ``length``-byte strings share one anchor.

    A string's anchor is its half-long piece with the least hash, the first of equals. Equal
    strings have the same anchor at the same place, so strings need comparing only with
    others of their anchor and offset. Returns each run's first and last start, a key for
    the anchor and its offset from the first start, and the rolling hash.
    """
    roll = RollingHash(data)
    if len(data) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none.astype(np.uint64), roll
    piece = length // 2
    place = np.arange(len(data) - piece + 1, dtype=np.uint64)
    pieces = roll.windows(piece)
    bits = U64(max(1, len(data).bit_length()))
    best = _sliding_least((pieces >> bits << bits) | place, length - piece + 1)
    anchor = (best & ((U64(1) << bits) - U64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], len(anchor)) - 1
    at = anchor[first]
    return first, last, at, pieces[at], roll


def _texts(column: pa.Array):
    """Number and bytes of each text."""
    for chunk in text_chunks(column):
        for i in range(len(chunk)):
            yield chunk.first + i, chunk.data[chunk.bounds[i]:chunk.bounds[i + 1]]


def _int64(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate(parts).astype(np.int64) if parts else np.empty(0, np.int64))


_RUN = "doc_id long, text_hash long, first long, last long, at long, anchor long, context long"


def _run_rows(batch: pa.RecordBatch, rows: list, *columns: list) -> pa.RecordBatch:
    row = _int64(rows)
    return pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), *map(_int64, columns)],
                                      ["doc_id", "text_hash", "first", "last", "at", "anchor", "context"])


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row per run of start positions; ``context`` is the hash of all its strings' bytes."""
    def run(batches):
        for batch in batches:
            found = [[] for _ in range(6)]
            for i, data in _texts(batch.column(2)):
                first, last, at, anchor, roll = anchored_runs(data, length)
                context = mix(roll.slices(first, last + length) + (at - first).astype(np.uint64)) if len(first) else anchor
                for column, values in zip(found, (np.full(len(first), i), first, last, at, anchor, context)):
                    column.append(values)
            yield _run_rows(batch, *found)

    return docs.mapInArrow(run, _RUN)


def _blocks(wanted: DataFrame, length: int, size: int) -> DataFrame:
    """The ``runs`` (``first, last, at``) of each text, cut into blocks of up to ``size`` starts.

    Blocks are counted from the anchor, so equal strings are in the same block of their runs. The
    ``anchor`` of a block is the hash of the bytes that all its strings share.
    """
    def run(batches):
        for batch in batches:
            runs = batch.column(3)
            bounds = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy())])
            each = [f.to_numpy().astype(np.int64) for f in runs.flatten().flatten()]
            found = [[] for _ in range(6)]
            for i, data in _texts(batch.column(2)):
                first, last, at = (c[bounds[i]:bounds[i + 1]] for c in each)
                lowest = (first - at) // size
                n = (last - at) // size - lowest + 1
                block = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lowest, n)
                at = np.repeat(at, n)
                base = at + block * size
                first, last = np.maximum(base, np.repeat(first, n)), np.minimum(base + size - 1, np.repeat(last, n))
                roll = RollingHash(data)
                anchor = mix(roll.slices(base + size - 1, base + length) + (at - base).astype(np.uint64))
                context = mix(roll.slices(first, last + length) + (first - base).astype(np.uint64))
                for column, values in zip(found, (np.full(len(base), i), first, last, at, anchor, context)):
                    column.append(values)
            yield _run_rows(batch, *found)

    return wanted.mapInArrow(run, _RUN)


def _settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose strings all occur again, and those that need a closer look.

    Strings of a run whose anchor occurs once are unique, and a run with the same context as
    another is repeated as it stands. Where an anchor has a context that occurs once, one run of
    each of its contexts is looked at again.
    """
    shared = (runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("lo"), F.max("context").alias("hi"))
              .where("n > 1").select("anchor", (F.col("lo") < F.col("hi")).alias("varied")))
    runs = stored(runs.join(shared.hint("shuffle_hash"), "anchor"), "shared-anchors")
    place = F.struct("doc_id", "text_hash", "first", "last", "at")
    contexts = stored(runs.groupBy("anchor", "context", "varied").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")), "contexts")
    whole = (runs.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"])
             .select("doc_id", "text_hash", "first", "last"))
    single = contexts.where("varied and n = 1").select("anchor").distinct()
    return whole, contexts.where("varied").join(single, "anchor").select("one.*")


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text_hash, first, last``: starts of strings that occur again.

    ``docs`` has ``doc_id, text_hash, text``; each run covers the ``length``-byte strings that
    start from ``first`` to ``last``.

    Strings are compared within their anchor only (see ``anchored_runs``), about one row for
    90 bytes of text. Runs whose whole surroundings recur are repeated as they stand. Where
    surroundings differ, at the ends of copied passages, runs are cut into blocks, and only
    the block in which a passage ends into single strings.
    """
    found, unclear = _settled(stored(_anchors(docs, length), "anchors"))
    for size in (BLOCK, 1):
        wanted = (unclear.groupBy("doc_id", "text_hash")
                  .agg(F.collect_list(F.struct("first", "last", "at")).alias("runs")))
        same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["text_hash"] == wanted["text_hash"])
        texts = docs.join(wanted, same).select(docs["doc_id"], docs["text_hash"], "text", "runs")
        whole, unclear = _settled(stored(_blocks(texts, length, size), "blocks"))
        found = found.union(whole)
    return found


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per row of ``docs``.

    Every byte of a ``length``-byte string that also starts anywhere else, in the same text or
    another, is taken out; ``kept`` is what remains of the UTF-8 bytes, which may cut a
    character in two. Strings are judged on the texts as given. Null is an empty text, and
    texts shorter than ``length`` bytes stay whole. Repeated rows are copies of each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = (repeated_runs(docs, length).groupBy("doc_id", "text_hash")
             .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (docs["text_hash"] == found["text_hash"])
    data = docs.join(found, same, "left").select(docs["doc_id"], "text", "runs")

    def run(batches):
        for batch in batches:
            runs = batch.column(2).to_pylist()
            sizes, removed, spans, kept = [], [], [], []
            for i, data in _texts(batch.column(1)):
                edge = np.zeros(len(data) + 1, dtype=np.int64)
                for r in runs[i] or ():
                    edge[r["first"]] += 1
                    edge[r["last"] + length] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return data.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

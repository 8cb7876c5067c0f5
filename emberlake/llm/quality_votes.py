"""Text quality by the votes of the nearest labelled documents in a latent semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emberlake.llm.hashing import Chunk, split_words, text_chunks

BYTE_PAIRS = 1024
SHAPES = 256
FEATURES = BYTE_PAIRS + SHAPES
DIMENSIONS = 48
MOST_EXAMPLES = 3000
NEIGHBOURS = 15


def features(chunk: Chunk) -> np.ndarray:
    """Counts of byte pairs and word shapes, a row per text.

    A word's shape is made of how it begins and ends (small, capital, digit, symbol, beyond
    ASCII), its length class, and whether the same word stands up to three places before.
    """
    n = len(chunk)
    doc = np.repeat(np.arange(n), np.diff(chunk.bounds))
    out = np.zeros((n, FEATURES), dtype=np.float32)
    if not len(doc):
        return out
    pairs = chunk.data[:-1].astype(np.int64) * 31 + chunk.data[1:].astype(np.int64) * 257
    inside = doc[1:] == doc[:-1]
    at = doc[:-1][inside] * BYTE_PAIRS + pairs[inside] % BYTE_PAIRS
    out[:, :BYTE_PAIRS] = np.bincount(at, minlength=n * BYTE_PAIRS).reshape(n, BYTE_PAIRS)
    words = split_words(chunk)
    if len(words.starts):
        owner = np.repeat(np.arange(n), np.diff(words.bounds))
        again = np.zeros(len(owner), dtype=np.int64)
        for back in (1, 2, 3):
            again[back:] |= (words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])
        kind = _KINDS[chunk.data]
        length = np.minimum(np.log2(words.ends - words.starts).astype(np.int64), 4)
        shape = ((kind[words.starts] * 5 + kind[words.ends - 1]) * 5 + length) * 2 + again
        at = owner * SHAPES + shape
        out[:, BYTE_PAIRS:] = np.bincount(at, minlength=n * SHAPES).reshape(n, SHAPES)
    return out


_KINDS = np.array([4 if b >= 128 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit()
                   else 3 for b in range(256)])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Term weights, the projection to latent dimensions, and labelled vectors in them."""

    weights: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    prior: float
    neighbours: int

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors; both groups of terms weigh the same, whatever the text's length."""
        pairs = _unit(np.sqrt(counts[:, :BYTE_PAIRS]) * self.weights[:BYTE_PAIRS])
        shapes = _unit(np.sqrt(counts[:, BYTE_PAIRS:]) * self.weights[BYTE_PAIRS:])
        return np.hstack([pairs, shapes])

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest examples, each weighted by its similarity.

        Cosines with all examples are computed as one matrix product. Texts without terms
        get the share of label 1 among all examples.
        """
        if not len(self.examples):
            return np.full(len(counts), self.prior)
        latent = _unit(self.vectors(counts) @ self.projection)
        cosines = latent @ self.examples.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0.0) ** 8 + 1e-9
        votes = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.where(counts.any(axis=1), votes, self.prior)


def _all_features(texts: pa.Array) -> np.ndarray:
    rows = [features(c) for c in text_chunks(texts)]
    return np.vstack(rows) if rows else np.zeros((0, FEATURES), dtype=np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES,
                dimensions: int = DIMENSIONS, neighbours: int = NEIGHBOURS) -> QualityModel:
    """Learns from the texts of ``docs`` whose ``doc_id`` has a ``quality`` (0 or 1) in ``labels``.

    At most ``most_examples`` labels are used, those with the smallest hashes of their id, half
    of them of each kind as far as there are so many. They are picked by id, so other texts
    are never shuffled. Executors turn the texts into term counts; only these bounded rows
    reach the driver, which finds the latent dimensions.
    """
    known = (labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
             .join(docs.where("text is not null").select("doc_id").distinct(), "doc_id"))
    keys = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples // 2)
            for q in (0, 1)]
    chosen = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(keys[0].union(keys[1])), "doc_id")

    def run(batches):
        for batch in batches:
            x = _all_features(batch.column(0)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column(1), batch.column(2)],
                                             ["counts", "quality", "doc_id"])

    got = (chosen.select("text", "quality", F.col("doc_id").cast("long").alias("doc_id"))
           .mapInArrow(run, "counts binary, quality int, doc_id long").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")]))
    labels = np.array(got["quality"].to_pylist(), dtype=np.float32)
    if not len(labels):
        empty = np.zeros((0, dimensions), dtype=np.float32)
        return QualityModel(np.ones(FEATURES, np.float32), np.zeros((FEATURES, dimensions), np.float32), empty, labels, 0.5, neighbours)
    counts = np.minimum(np.frombuffer(b"".join(got["counts"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32), 60000)
    del got
    seen = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(labels)) / (1 + seen)).astype(np.float32) + 0.2
    model = QualityModel(weights, np.zeros((0, 0)), np.zeros((1, 1)), labels, float(labels.mean()), neighbours)
    x = model.vectors(counts)
    del counts
    _, axes = np.linalg.eigh(x.T @ x)
    model.projection = np.ascontiguousarray(axes[:, ::-1][:, :dimensions]).astype(np.float32)
    model.examples = _unit(x @ model.projection).astype(np.float32)
    return model


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``score``, from 0 to 1: higher is better text.

    The model, a few megabytes whatever the data, is broadcast. Null and empty texts get the
    share of good ones among the examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    data = docs.select(F.col("text").cast("string").alias("_text"), *keep)
    schema = StructType([*data.schema.fields[1:], StructField("score", DoubleType())])

    def run(batches):
        for batch in batches:
            scores = [shared.value.scores(features(c)) for c in text_chunks(batch.column(0))]
            scores = np.concatenate(scores) if scores else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores.astype(np.float64))],
                                             [*batch.schema.names[1:], "score"])

    return data.mapInArrow(run, schema)


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``least``; their columns stay as they are."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return score_quality(whole, model, ["row"]).where(F.col("score") >= least).select("row.*")

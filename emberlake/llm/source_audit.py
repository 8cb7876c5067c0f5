"""How the sources of a language differ in the words they use.

Each source has a share of every term of its language, and two sources differ by the sum of
``(p - q)**2 / (p + q)`` over all terms. Most terms are missing from most sources, so the sum is
taken as if no term occurred anywhere, and corrected where one does. The terms' counts by source
are put into a prefix tree, in the order of the sources: terms with equal counts in the first
sources share a path, and a pair of sources is corrected once for each node and ancestor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.hashing import mix, text_chunks
from emberlake.llm.tables import stored
from emberlake.llm.terms import counted, name_hashes, split_terms

LEAST_DOCUMENTS = 10
TOP_TERMS = 10

# Letters, and all bytes of characters beyond ASCII.
_IS_TERM = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term, and the documents that have it."""
    def run(batches):
        for batch in batches:
            (langs, lang_names, _), (sources, source_names, _) = name_hashes(batch.column(0)), name_hashes(batch.column(1))
            groups = langs.astype(np.int64) * len(source_names) + sources
            for chunk in text_chunks(batch.column(2), 1 << 23, 1 << 20):
                terms = split_terms(chunk, _IS_TERM)
                rows = chunk.first + terms.texts
                at, in_text = counted(mix(terms.hashes ^ mix(rows.astype(np.uint64))))
                _, first, back, texts = np.unique(mix(terms.hashes[at] ^ mix(groups[rows[at]].astype(np.uint64))),
                                                  return_index=True, return_inverse=True, return_counts=True)
                n = np.zeros(len(first), dtype=np.int64)
                np.add.at(n, back, in_text)
                of = groups[rows[at[first]]]
                yield pa.RecordBatch.from_arrays(
                    [lang_names.take(pa.array(of // len(source_names))), source_names.take(pa.array(of % len(source_names))),
                     terms.strings(at[first]), pa.array(n), pa.array(texts)], ["lang", "source", "term", "n", "docs"])

    return (docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term, in billionths, where ``total`` terms occur and ``terms`` are told apart."""
    return F.expr(f"1 + (1000000000 * (cast({count} as decimal(20,0)) + 2)) div (cast({total} as decimal(20,0)) + 2 * terms)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _tree(paths: list[list[int]], terms: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's item, parent (-1 at the top) and number of terms; parents come first."""
    children, items, parents, counts = {}, [], [], []
    for path, n in zip(paths, terms):
        node = -1
        for item in path:
            child = children.setdefault((node, item), len(items))
            if child == len(items):
                items.append(item)
                parents.append(node)
                counts.append(0)
            counts[child] += n
            node = child
    return np.array(items, np.int64), np.array(parents, np.int64), np.array(counts, np.int64)


def _pair_corrections(shared: DataFrame) -> DataFrame:
    """``lang, source, item, value`` from rows ``lang, path, terms``.

    A path has ``(source, p, none)`` for each source with the term: its share, and the share of a
    term that the source lacks. What both sources' terms add beyond each one's own correction is
    summed over the node-ancestor pairs of the tree of each batch.
    """
    def run(batches):
        for batch in batches:
            langs = batch.column(0).to_pylist()
            cuts = [0, *[i for i in range(1, len(langs)) if langs[i] != langs[i - 1]], len(langs)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if lo == hi:
                    continue
                column = batch.column(1).slice(lo, hi - lo)
                sources, p, none = column.flatten().flatten()
                sources = sources.dictionary_encode()
                p, codes = p.to_numpy(), sources.indices.to_numpy().astype(np.int64)
                _, first, items = np.unique(codes << 32 | p, return_index=True, return_inverse=True)
                ends = column.offsets.to_numpy() - column.offsets[0].as_py()
                items = items.tolist()
                item, parent, terms = _tree([items[a:b] for a, b in zip(ends[:-1], ends[1:])], batch.column(2).slice(lo, hi - lo).to_pylist())
                p, none, codes = p[first], none.to_numpy()[first], codes[first]
                node, above = np.arange(len(item)), parent
                pairs, values = [], []
                while True:
                    node, above = node[above >= 0], above[above >= 0]
                    if not len(node):
                        break
                    i, j = item[above], item[node]
                    pairs.append(codes[i] * len(sources.dictionary) + codes[j])
                    values.append(terms[node] * (_distances(p[i], p[j]) - _distances(p[i], none[j])
                                                 - _distances(none[i], p[j]) + _distances(none[i], none[j])))
                    above = parent[above]
                if not pairs:
                    continue
                pairs, back = np.unique(np.concatenate(pairs), return_inverse=True)
                sums = np.zeros(len(pairs), dtype=np.int64)
                np.add.at(sums, back, np.concatenate(values))
                names = sources.dictionary
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[lo]] * len(pairs)), names.take(pa.array(pairs // len(names))),
                     names.take(pa.array(pairs % len(names))), pa.array(sums)], ["lang", "source", "item", "value"])

    return (shared.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(run, "lang string, source string, item string, value long"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    swapped = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return pairs.select("lang", F.explode(swapped).alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each language and source of ``docs``.

    Rows of part ``pair`` have every other source of the language, the most different first; those
    of part ``term`` the ``top_terms`` terms that the source uses more than its language does.
    ``value`` is the distance in billionths, each term's rounded down.

    Terms are runs of letters and of any characters beyond ASCII, with A-Z in lower case. Those
    in fewer than ``least_documents`` documents of the language are left out. Null texts,
    languages and sources count as empty ones; a source without any term still has its pairs. Repeated
    rows count as often as they stand there, very long texts are counted whole, and ties go by
    the UTF-8 bytes of the item.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(term_counts(docs).groupBy("lang", "term")
                  .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"))
                  .where(F.col("docs") >= least_documents).select("lang", "term", "total", "counts"), "source-terms")
    uses = kept.select("lang", "term", "total", F.inline("counts"))
    sources = stored(docs.select("lang", "source").distinct()
                     .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
                     .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_size")), "lang", "left")
                     .fillna(0, ["size", "terms", "lang_size"])
                     .withColumn("zero", F.lit(0))
                     .withColumn("none", F.when(F.col("terms") > 0, _share("zero", "size")).otherwise(1)).drop("zero"), "source-sizes")
    shares = uses.join(sources, ["lang", "source"]).withColumn("p", _share("n", "size"))
    terms = (shares.withColumn("q", _share("total", "lang_size")).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), _distance("p", "q").alias("value")))

    others = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("other"))
    nowhere = (sources.join(others, "lang").where("source != item")
               .select("lang", "source", "item", (F.col("terms") * _distance("none", "other")).alias("value")))
    alone = (shares.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("n"))
             .join(others, "lang").where("source != item").groupBy("lang", "source", "item")
             .agg(F.sum(F.col("n") * (_distance("p", "other") - _distance("none", "other"))).alias("value")))
    paths = (shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "none"))).alias("path"))
             .where(F.size("path") > 1).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")))
    pairs = (nowhere.union(_both_ways(alone)).union(_both_ways(_pair_corrections(paths)))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return _ranked(pairs, "pair").union(_ranked(terms, "term").where(F.col("rank") <= top_terms))

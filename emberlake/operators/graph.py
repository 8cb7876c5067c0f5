"""Property-graph operators on a vertex table ``(id, ...)`` and an edge table
``(src, dst, ...)``.

Everything is a join or an aggregation over the edge table, so a graph is processed as
two distributed tables; nothing is collected except iteration stop tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators.frames import broadcast_if_small


def complete_vertices(vertices: DataFrame, edges: DataFrame, default: dict) -> DataFrame:
    """Vertices plus every edge endpoint missing from them, with default attributes."""
    ends = (edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
            .distinct())
    missing = ends.join(vertices.select("id"), "id", "left_anti")
    for name, value in default.items():
        missing = missing.withColumn(name, F.lit(value).cast(vertices.schema[name].dataType))
    return vertices.unionByName(missing.select(*vertices.columns))


def degrees(edges: DataFrame) -> DataFrame:
    """id, in_degree, out_degree, degree for every vertex with an edge."""
    msgs = (edges.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o"))
            .unionByName(edges.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o"))))
    return (msgs.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                   F.sum("o").cast("bigint").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str]) -> DataFrame:
    """Edges with the source's and destination's attributes as ``src_<a>`` and ``dst_<a>``."""
    v = broadcast_if_small(vertices.select("id", *attrs))
    s = v.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = v.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(s, "src").join(d, "dst")


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_pred=None, edge_pred=None):
    """Vertices passing ``vertex_pred`` and edges passing ``edge_pred`` whose ends both survive."""
    v = vertices if vertex_pred is None else vertices.where(vertex_pred)
    e = edges if edge_pred is None else edges.where(edge_pred)
    ids = broadcast_if_small(v.select("id"))
    e = (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return v, e


def mask(edges: DataFrame, other_edges: DataFrame) -> DataFrame:
    """Edges whose (src, dst) pair also occurs in ``other_edges``; attributes from the left."""
    return edges.join(other_edges.select("src", "dst").distinct(), ["src", "dst"], "left_semi")


def group_edges(edges: DataFrame, *aggs) -> DataFrame:
    """Merge parallel edges into one per (src, dst)."""
    return edges.groupBy("src", "dst").agg(*aggs)


def reverse(edges: DataFrame) -> DataFrame:
    return edges.withColumnsRenamed({"src": "dst", "dst": "src"}).select(*edges.columns)


def pagerank_fixed_rounds(spark: SparkSession, links: DataFrame, rounds: int = 10,
                          checkpoint_every: int = 5) -> DataFrame:
    """Un-normalised PageRank over distinct links: every source starts at 1.0; each round
    a ranked page sends rank / out-links along each link and pages that receive
    something get ``0.15 + 0.85 * received``; pages that receive nothing drop out.

    Returns ``id, rank``. The lineage is cut with a reliable checkpoint every few rounds.
    """
    links = links.select("src", "dst").distinct()
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = links.join(out, "src").checkpoint()
    ranks = weighted.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(rounds):
        contribs = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                    .select(F.col("dst").alias("id"), (F.col("rank") / F.col("_out")).alias("c")))
        ranks = contribs.groupBy("id").agg((F.lit(0.15) + F.lit(0.85) * F.sum("c")).alias("rank"))
        if (i + 1) % checkpoint_every == 0:
            ranks = ranks.checkpoint()
    return ranks


def pagerank_converged(spark: SparkSession, vertex_ids: DataFrame, edges: DataFrame,
                       tol: float = 0.001,
                       checkpoint_every: int = 5) -> tuple[DataFrame, int]:
    """PageRank of every vertex until no rank moves by more than ``tol`` in a round.

    ``r(v) = 0.15 + 0.85 * sum(r(u) * w(u, v) / out(u))`` where parallel edges add to the
    weight ``w`` and ``out`` counts them; rank of vertices without out-edges is lost.
    Final ranks are scaled to sum to the number of vertices. Returns ``(id, rank)`` and
    the number of rounds run.
    """
    w = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_w"))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = w.join(out, "src").select("src", "dst", (F.col("_w") / F.col("_out")).alias("_f")).checkpoint()
    ids = vertex_ids.select("id").distinct().checkpoint()
    ranks = ids.withColumn("rank", F.lit(1.0))
    rounds = 0
    while True:
        contribs = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                    .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("_f")).alias("s")))
        new = (ids.join(contribs, "id", "left")
               .select("id", (F.lit(0.15) + F.lit(0.85) * F.coalesce("s", F.lit(0.0))).alias("rank")))
        new = new.checkpoint() if (rounds + 1) % checkpoint_every == 0 else new.cache()
        delta = (new.join(ranks.withColumnRenamed("rank", "_old"), "id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("_old")))).collect()[0][0])
        ranks.unpersist()
        ranks = new
        rounds += 1
        if delta is None or delta <= tol:
            break
    n, total = ranks.agg(F.count(F.lit(1)), F.sum("rank")).collect()[0]
    scale = (n / total) if total else 1.0
    return ranks.withColumn("rank", F.col("rank") * F.lit(scale)), rounds

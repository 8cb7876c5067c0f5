"""The views that jobs publish beside their result: metrics, coefficients, counts and rankings."""

from __future__ import annotations

import numpy as np
import pytest

from emberlake.plans import bikes, catalog, customers, forum, vectors
from emberlake.streaming import logs
from tests.oracle import duck, rows_match


def rows(spark, view: str) -> list[tuple]:
    return [tuple(r) for r in spark.table(view).collect()]


def auc(label: np.ndarray, score: np.ndarray) -> float:
    """Share of pairs of a positive and a negative row in the right order; ties count half."""
    pos, neg = score[label == 1], score[label == 0]
    return float(((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg)).mean())


def same(spark, data_dir: str, view: str, sql: str) -> None:
    ok, message = rows_match(rows(spark, view), duck(data_dir).execute(sql).fetchall())
    assert ok, message


def test_vector_clusters(spark, tiny):
    got = vectors.embedding_kmeans(spark, tiny, k=4).toPandas()
    centres = np.array([c for _, c in sorted(rows(spark, "embedding_centres"))])
    v = vectors.vectors(spark, tiny)[0].toPandas().set_index("vec_id").loc[got.vec_id].v
    gaps = ((np.stack(v.to_list())[:, None] - centres) ** 2).sum(axis=2)
    assert np.allclose(gaps.min(axis=1), got.distance ** 2) and (gaps.argmin(axis=1) == got.cluster).all()
    assert dict(rows(spark, "embedding_cluster_measures"))["within_cluster_sum_of_squares"] == pytest.approx(gaps.min(axis=1).sum())


def test_vector_labels(spark, tiny):
    got = vectors.embedding_label_classifier(spark, tiny).toPandas()
    measures = dict(rows(spark, "embedding_label_measures"))
    assert measures["accuracy"] == pytest.approx((got.label == got.prediction).mean())
    assert 0 < measures["weighted_f1"] <= 1


def test_vector_matrix_and_outliers(spark, tiny):
    entries = vectors.embedding_matrix_entries(spark, tiny)
    same(spark, tiny, "embedding_matrix_shape", "SELECT max(vec_id) + 1, max(len(embedding)) FROM embeddings")
    vector = spark.table("embedding_matrix_rows").orderBy("vec_id").first()
    assert {r.j: r.value for r in entries.where(f"i = {vector.vec_id}").collect()} == {j: x for j, x in enumerate(vector.row) if x}
    kept = vectors.embedding_outliers(spark, tiny).toPandas()
    removed = spark.table("removed_embeddings").toPandas()
    assert len(removed) == 2 and removed.score.min() >= kept.score.max() and not set(removed.vec_id) & set(kept.vec_id)


TRIPS = "WITH t AS (SELECT DISTINCT trip_id, start_terminal AS src, end_terminal AS dst, start_station, end_station FROM bike_trips) "
GRAPH_COUNTS_SQL = TRIPS + """
SELECT 'vertices', count(*) FROM (SELECT station_id FROM bike_stations UNION SELECT src FROM t UNION SELECT dst FROM t)
UNION ALL SELECT 'edges', count(*) FROM t
"""
LANDMARK_COUNTS_SQL = TRIPS + """, k AS (SELECT station_id FROM bike_stations WHERE landmark = 'Harrowgate')
SELECT 'vertices', count(*) FROM k
UNION ALL SELECT 'edges', count(*) FROM t WHERE src IN (SELECT station_id FROM k) AND dst IN (SELECT station_id FROM k)
"""
UNNAMED_TRIPS_SQL = TRIPS + """
SELECT count(*) FROM t WHERE NOT (coalesce(start_station IN (SELECT name FROM bike_stations), false)
                                  AND coalesce(end_station IN (SELECT name FROM bike_stations), false))
"""


@pytest.mark.parametrize("job,view,sql", [
    (bikes.station_degrees, "route_graph_counts", GRAPH_COUNTS_SQL),
    (bikes.landmark_subgraph, "landmark_graph_counts", LANDMARK_COUNTS_SQL),
    (bikes.named_route_graph, "unnamed_trips", UNNAMED_TRIPS_SQL),
], ids=["route_graph_counts", "landmark_graph_counts", "unnamed_trips"])
def test_graph_counts(spark, tiny, job, view, sql):
    job(spark, tiny)
    same(spark, tiny, view, sql)


def test_top_stations(spark, tiny):
    ranks = bikes.station_pagerank_converged(spark, tiny).collect()
    want = sorted(ranks, key=lambda r: (-r["rank"], r.station_id))[:10]
    assert sorted(rows(spark, "top_stations")) == sorted(tuple(r) for r in want)


def test_purchase_graph(spark, tiny):
    edges = customers.purchase_graph(spark, tiny).toPandas()
    assert rows(spark, "purchase_graph_counts") == [(edges.order_id.nunique() + edges.customer_id.nunique(), len(edges))]
    weights = edges.groupby("order_id").weight.sum()
    assert rows(spark, "heaviest_order") == [(weights.idxmax(), weights.max())]
    degrees = spark.table("purchase_graph_degrees").where("kind = 'customer'").toPandas().set_index("id")
    assert degrees.in_degree.to_dict() == edges.groupby("customer_id").size().to_dict() and not degrees.out_degree.any()


def test_posting_clusters_come_to_rest(spark, tiny):
    got = forum.posting_clusters(spark, tiny).toPandas()
    (rounds, converged), = rows(spark, "posting_cluster_run")
    assert len(got) and 1 <= rounds <= 120 and converged == (rounds < 120)


def test_customer_field_gaps(spark, data_root):
    folder = f"{data_root}/odd"
    customers.clean_customers(spark, folder)
    gaps = dict(rows(spark, "customer_field_gaps"))
    for name, n in gaps.items():
        sql = f"SELECT count(*) FROM customers WHERE {name} IS NULL OR regexp_full_match(CAST({name} AS VARCHAR), '\\s*')"
        assert n == duck(folder).execute(sql).fetchone()[0], name


def test_users_after_each_batch(spark, scratch):
    # Invented log lines; only lines with a user text other than "-" count.
    days = [["10.0.0.1 - ann x", "10.0.0.2 - - x"], ["10.0.0.3 - bob x", "10.0.0.1 - ann x"]]
    state = f"{scratch}/state"
    for day, lines in enumerate(days):
        table = spark.createDataFrame([(f"day-{day}", i, v) for i, v in enumerate(lines)], "file_name string, line_no int, line string")
        table.coalesce(1).write.mode("append").parquet(f"{scratch}/logs")
        got = logs.stream_running_user_counts(spark, f"{scratch}/logs", state)
    assert sorted(tuple(r) for r in got.collect()) == [("ann", 2), ("bob", 1)]
    assert [n for _, n in sorted(rows(spark, "users_per_batch"))] == [1, 2]


def test_store_tables_and_files_hold_all_rows(spark, tiny):
    got = sorted(tuple(r) for r in catalog.retail_tables_import(spark, tiny).collect())
    con = duck(tiny)
    assert len(got) == 6 and got == sorted(rows(spark, "store_file_copies"))
    assert all(n == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0] for name, n, _ in got)

"""Laws and brute-force checks for jobs that have no exact SQL form."""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.functions.udfs import slugify
from emberlake.operators import graph
from emberlake.operators.frames import null_safe_subtract, number_within_key, running_sums_descending
from emberlake.operators.stats import chi2_sf, kolmogorov_sf
from emberlake.plans import bikes, customers, forum, logs, statistics, text, vectors


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_term_hashing_matches_murmur3(spark, sf):
    got = {(r.product_id, r.feature): r["count"] for r in text.description_term_hashing(spark, sf).collect()}
    want = {}
    for r in spark.read.parquet(f"{sf}/products.parquet").collect():
        for tok in (r.product_description or "").lower().split():
            key = (r.product_id, murmur3_32(tok.encode("utf-8")) % (1 << 20))
            want[key] = want.get(key, 0) + 1.0
    assert got == want


def test_slug_laws(spark, sf):
    rows = customers.product_name_slugs(spark, sf).collect()
    import re
    for r in rows:
        assert r.slug is None or r.slug == "" or re.fullmatch(r"[a-z0-9]+(-[a-z0-9]+)*", r.slug)
    assert slugify("  Héllo World!! ") == "h-llo-world"
    assert slugify(None) is None


def test_sampling_is_partition_invariant(spark, sf):
    a = statistics.stratified_order_sample(spark, sf)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = statistics.stratified_order_sample(spark, sf)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.collect()) == sorted(b.collect())
    split = statistics.orders_random_split(spark, sf)
    assert split.count() == split.select("order_id").distinct().count()


def test_sample_k_per_tag(spark, sf):
    s = forum.sample_posts_per_tag(spark, sf, k=3)
    counts = {r.tag: r["count"] for r in s.groupBy("tag").count().collect()}
    q = (spark.read.parquet(f"{sf}/posts.parquet").where("post_type = 1 AND tag IS NOT NULL")
         .dropDuplicates(["post_id"]).groupBy("tag").count().collect())
    assert counts == {r.tag: min(3, r["count"]) for r in q}


def test_pagerank_converged_near_fixed_point(spark, sf):
    got = {r.station_id: r.rank for r in bikes.station_pagerank_converged(spark, sf).collect()}
    v, e = bikes.route_graph(spark, sf)
    ids = sorted(r.id for r in v.collect())
    pos = {x: i for i, x in enumerate(ids)}
    edges = [(r.src, r.dst) for r in e.collect()]
    out = np.zeros(len(ids))
    for s, _ in edges:
        out[pos[s]] += 1
    r = np.ones(len(ids))
    for _ in range(500):
        nxt = np.full(len(ids), 0.15)
        for s, d in edges:
            nxt[pos[d]] += 0.85 * r[pos[s]] / out[pos[s]]
        r = nxt
    r = r * len(ids) / r.sum()
    for i, x in enumerate(ids):
        assert got[x] == pytest.approx(r[i], rel=0.01)


def test_pagerank_fixed_small_graph(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 1), (1, 2)], "src long, dst long")
    got = {r.id: r.rank for r in graph.pagerank_fixed_rounds(spark, links, 10).collect()}
    ranks = {1: 1.0, 2: 1.0, 3: 1.0}
    out = {1: [2], 2: [1, 3], 3: [1]}
    for _ in range(10):
        recv = {}
        for s, rank in ranks.items():
            for d in out[s]:
                recv[d] = recv.get(d, 0.0) + rank / len(out[s])
        ranks = {k: 0.15 + 0.85 * v for k, v in recv.items()}
    assert got == pytest.approx(ranks)


def test_kmeans_members_at_nearest_centre(spark, sf):
    res = bikes.station_kmeans(spark, sf).collect()
    trips_with_station = bikes.trips(spark, sf).join(
        bikes.stations(spark, sf).select(F.col("station_id").alias("start_terminal"), "lat", "long"),
        "start_terminal").where("NOT (lat = 0 AND long = 0)")
    assert sum(r.points for r in res) == trips_with_station.count()
    clusters = forum.posting_clusters(spark, sf).collect()
    centres = {(r.centre_x, r.centre_y) for r in clusters}
    for r in clusters[:500]:
        d = (r.x - r.centre_x) ** 2 + (r.y - r.centre_y) ** 2
        assert all(d <= (r.x - cx) ** 2 + (r.y - cy) ** 2 for cx, cy in centres)


def test_geofenced_centres_inside_box(spark, sf):
    for r in bikes.geofenced_trip_clusters(spark, sf).collect():
        assert 45.95 < r.lat < 46.40 and 7.20 < r.long < 7.60


def test_nearby_pairs_match_all_pairs(spark, sf):
    got = {(r.station_a, r.station_b) for r in bikes.nearby_station_pairs(spark, sf).collect()}
    st = spark.read.parquet(f"{sf}/bike_stations.parquet").collect()
    want = set()
    for a in st:
        for b in st:
            if a.station_id == b.station_id:
                continue
            p1, p2 = math.radians(a.lat), math.radians(b.lat)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                math.radians(b.long - a.long) / 2) ** 2
            d = (3963 - 13 * math.sin(p1)) * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))
            if d <= 1.0:
                want.add((a.station_id, b.station_id))
    assert got == want


def test_ks_and_chi_square_against_brute_force(spark, sf):
    row = statistics.duration_ks_test(spark, sf).first()
    x = np.sort([math.log(r.duration) for r in bikes.trips(spark, sf).where("duration > 0").collect()])
    cdf = np.array([0.5 * (1 + math.erf((v - 6.4) / (0.8 * math.sqrt(2)))) for v in x])
    n = len(x)
    d = max(np.max(np.arange(1, n + 1) / n - cdf), np.max(cdf - np.arange(0, n) / n))
    assert row.statistic == pytest.approx(d, rel=1e-6)
    assert row.p_value == pytest.approx(kolmogorov_sf(math.sqrt(n) * d), rel=1e-9)
    assert chi2_sf(3.84145882, 1) == pytest.approx(0.05, rel=1e-6)
    assert chi2_sf(18.307, 10) == pytest.approx(0.05, rel=1e-3)


def test_state_status_chi_square_brute_force(spark, sf):
    row = statistics.state_status_chi_square(spark, sf).first()
    o = spark.read.parquet(f"{sf}/shop_orders.parquet").dropDuplicates(["order_id"])
    c = spark.read.parquet(f"{sf}/customers.parquet")
    j = (o.join(c, o.order_customer_id == c.customer_id)
         .select(F.upper(F.trim("customer_state")).alias("s"), F.upper(F.trim("order_status")).alias("t"))
         .where("s IS NOT NULL AND t IS NOT NULL").collect())
    states = sorted({r.s for r in j})
    stats = sorted({r.t for r in j})
    m = np.zeros((len(states), len(stats)))
    for r in j:
        m[states.index(r.s), stats.index(r.t)] += 1
    e = m.sum(1, keepdims=True) * m.sum(0, keepdims=True) / m.sum()
    assert row.statistic == pytest.approx(((m - e) ** 2 / e).sum(), rel=1e-9)
    assert row.degrees_of_freedom == (len(states) - 1) * (len(stats) - 1)


def test_number_within_key_matches_row_number(spark):
    rows = [(k, t, t % 3) for k in (1, 2) for t in range(0, 50000, 700)]
    df = spark.createDataFrame(rows, "k long, t long, b long")
    got = number_within_key(df, "k", ["t"], F.floor(F.col("t") / 3000), "seq").collect()
    for r in got:
        assert r.seq == r.t // 700 + 1


def test_running_sums_descending(spark):
    df = spark.createDataFrame([(float(i), 1.0) for i in range(100)], "s double, n double")
    got = {r.s: r.cum_n for r in running_sums_descending(df, "s", ["n"], partitions=4).collect()}
    assert got == {float(i): float(100 - i) for i in range(100)}


def test_subtract_removes_every_copy(spark):
    # Made-up rows: duplicates and nulls on both sides.
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z"), (3, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    assert sorted(null_safe_subtract(a, b).collect()) == [(3, "z"), (3, "z")]


def test_embedding_laws(spark, sf):
    km = vectors.embedding_kmeans(spark, sf, k=4).collect()
    assert {r.cluster for r in km} <= set(range(4))
    out = vectors.embedding_outliers(spark, sf).count()
    v, _ = vectors.vectors(spark, sf)
    assert out == v.count() - 2
    pcs = vectors.embedding_pca(spark, sf).first().pc
    assert len(pcs) == 10


def test_sessions_cover_every_request(spark, sf):
    s = logs.user_sessions(spark, sf)
    total = s.agg(F.sum("requests")).first()[0]
    assert total == logs.logged_in_requests(spark, sf).count()

"""K-means against a NumPy brute force, rank propagation against unrolled SQL."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import clustering as C
from tessera.operators import graph as Gr
from tessera.plans import clustering as cplans
from tessera.sources.tables import LINKS, POINTS
from tests.oracle import assert_same_rows, duckdb_rows, reference_sql


@pytest.mark.parametrize("name", ["assign_clusters", "update_centers"])
def test_cluster_steps_match_sql(spark, mid_dir, name):
    assert_same_rows(getattr(cplans, name)(spark, mid_dir), mid_dir, reference_sql(name))


def _brute_kmeans(pts, centers, max_iter, tol=0.0):
    c = centers.copy()
    rounds = 0
    while rounds < max_iter:
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = pts[lab == j].mean(axis=0)
        rounds += 1
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if shift <= tol:
            break
    return c, rounds


def test_kmeans_matches_brute_force(spark, mid_dir):
    pts = np.array(duckdb_rows(mid_dir, "SELECT x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL"),
                   dtype=float)
    cen = duckdb_rows(mid_dir, "SELECT cluster_id, x, y FROM centers ORDER BY cluster_id")
    want, rounds = _brute_kmeans(pts, np.array([c[1:] for c in cen], dtype=float), 6)
    got = sorted(cplans.kmeans(spark, mid_dir).collect())
    assert [r.rounds for r in got] == [rounds] * len(cen)
    assert np.allclose(np.array([[r.x, r.y] for r in got]), want, rtol=1e-12)


def test_kmeans_resumes_from_saved_centers(spark, mid_dir, scratch_dir):
    full = sorted(cplans.kmeans(spark, mid_dir).collect())
    pts = spark.read.parquet(f"{mid_dir}/points.parquet")
    centers = cplans._centers_2d(spark, mid_dir)
    C.kmeans(pts, centers, max_iter=2, save_dir=f"{scratch_dir}/k")
    resumed = sorted(C.kmeans(pts, centers, max_iter=6, save_dir=f"{scratch_dir}/k").collect())
    assert resumed == full


def test_kmeans_relative_matches_brute_force(spark, mid_dir):
    vecs = [r[0] for r in duckdb_rows(mid_dir, "SELECT features FROM vectors")]
    vecs = np.array([v for v in vecs if v is not None and len(v) == 8 and all(e is not None for e in v)])
    cen = duckdb_rows(mid_dir, "SELECT cluster_id, features FROM centers ORDER BY cluster_id")
    c = np.array([f for _, f in cen], dtype=float)

    def dist(a, b):
        den = np.abs(a) + np.abs(b)
        with np.errstate(invalid="ignore", divide="ignore"):
            t = np.where(den == 0, 0.0, ((np.abs(a) - np.abs(b)) / np.where(den == 0, 1, den)) ** 2)
        return t.sum(axis=-1)

    rounds = 0
    while rounds < 6:
        lab = np.array([np.argmin(dist(c, v)) for v in vecs])
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = vecs[lab == j].mean(axis=0)
        rounds += 1
        same = all(dist(a, b) == 0 for a, b in zip(c, new))
        c = new
        if same:
            break
    got = sorted(cplans.kmeans_relative(spark, mid_dir).collect())
    assert got[0].rounds == rounds
    assert np.allclose(np.array([r.features for r in got]), c, rtol=1e-9, atol=1e-12)


def test_ties_go_to_lowest_cluster(spark):
    pts = spark.createDataFrame([(0, 9), (0, 5)], POINTS)
    got = dict(((r.x, r.y), r.cluster_id) for r in C.assign_clusters(pts, [(1, 0.0, 0.0), (2, 0.0, 10.0)]).collect())
    assert got == {(0, 9): 2, (0, 5): 1}


def test_rank_rounds_by_hand(spark):
    links = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "c")], LINKS)
    one = dict((r.node, r.rank) for r in Gr.propagate(links, 1).collect())
    assert one == pytest.approx({"b": 2 / 3, "c": 1 / 3})
    assert Gr.propagate(links, 2).count() == 0
    damped = dict((r.node, r.rank) for r in Gr.propagate(links, 1, damping=0.85, distinct=True).collect())
    assert damped == pytest.approx({"b": 0.575, "c": 0.575})


def test_hot_source_is_split_into_buckets(spark):
    rows = [("hub", str(i)) for i in range(50)] + [(str(i), "hub") for i in range(50)]
    links = spark.createDataFrame(rows, LINKS)
    split = sorted(Gr.propagate(links, 4, bucket_links=7).collect())
    whole = sorted(Gr.propagate(links, 4).collect())
    assert [r.node for r in split] == [r.node for r in whole]
    assert [r.rank for r in split] == pytest.approx([r.rank for r in whole])


def test_labels_use_final_centers(spark, mid_dir):
    labels = cplans.kmeans_labels(spark, mid_dir)
    final = sorted(cplans.kmeans(spark, mid_dir).collect())
    pts = np.array(duckdb_rows(mid_dir, "SELECT x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL"),
                   dtype=float)
    cen = np.array([[r.x, r.y] for r in final])
    ids = np.array([r.cluster_id for r in final])
    want = sorted(zip(pts[:, 0].astype(int), pts[:, 1].astype(int),
                      ids[((pts[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)]))
    got = sorted((r.x, r.y, r.cluster_id) for r in labels.collect())
    assert got == [(int(a), int(b), int(c)) for a, b, c in want]
    vec_labels = cplans.kmeans_relative_labels(spark, mid_dir)
    assert vec_labels.count() == C.valid_vectors(spark.read.parquet(f"{mid_dir}/vectors.parquet"), 8).count()


def test_rank_layout_is_kept_and_leaves_session_settings_alone(spark, mid_dir):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    links = spark.read.parquet(f"{mid_dir}/links.parquet")
    laid, _ = Gr._layout(links, False, Gr.BUCKET_LINKS)
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    plan = laid.groupBy("src", "salt").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("bucket_links", [7, 1000])
def test_rank_rounds_shuffle_once(spark, bucket_links):
    """Sums arrive where the next round's links are, also for a source of several buckets."""
    rows = [("hub", str(i)) for i in range(50)] + [(str(i), "hub") for i in range(50)]
    links = spark.createDataFrame(rows, LINKS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Gr.propagate(links, 4, bucket_links=bucket_links)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("SortMergeJoin") == 4 and plan.count("Exchange hashpartitioning") == 4 + 1


def test_more_centers_than_ten_thousand(spark):
    centers = spark.range(12_000).selectExpr("int(id) cluster_id", "double(id) x", "0d y")
    points = spark.createDataFrame([(11_999, 3), (5, 1), (7, None)], "x long, y long")
    assert sorted(map(tuple, C.assign_clusters(points, centers).collect())) == [(5, 1, 5), (11_999, 3, 11_999)]


def test_relative_means_are_plain_means(spark):
    vectors = spark.createDataFrame([([1e-19, 1e21],), ([3e-19, 3e21],)], "features array<double>")
    centers = spark.createDataFrame([(1, [1e-19, 1e21])], "cluster_id int, features array<double>")
    assert C.kmeans_relative(vectors, centers, max_iter=1).first().features == pytest.approx([2e-19, 2e21])


def test_kmeans_refuses_rounds_of_another_run(spark, scratch_dir):
    centers = spark.createDataFrame([(1, 0.0, 0.0), (2, 9.0, 9.0)], "cluster_id int, x double, y double")
    points = spark.createDataFrame([(1, 1), (8, 8)], "x long, y long")
    C.kmeans(points, centers, save_dir=f"{scratch_dir}/k")
    for other in ((points.limit(1), centers), (points, centers.where("cluster_id = 1"))):
        with pytest.raises(ValueError, match="another run"):
            C.kmeans(*other, save_dir=f"{scratch_dir}/k")




def _mostly_skipped(positions, points, distances):
    """Share of all comparisons that groups of centers leave."""
    groups = C.group_centers(positions, distances)
    assert sorted(i for _, _, members in groups for i in members) == list(range(len(positions)))
    done = 0
    for p in points:
        apart = distances(p, positions[[head for head, _, _ in groups]])
        done += len(groups) + sum(len(m) for d, (_, radius, m) in zip(apart, groups) if d - radius <= apart.min())
    return done / len(points) / len(positions)


def test_groups_of_many_centers_save_comparisons_and_keep_labels(spark):
    r = np.random.default_rng(5)
    centers = r.integers(0, 3000, (10_000, 2)).astype(float)
    centers[1], centers[77] = centers[0], centers[76]
    points = np.concatenate([r.integers(-50, 3050, (300, 2)), centers[:80].astype(int), [[10**6, -10**6]]])
    given = spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(centers)], "cluster_id int, x double, y double")
    rows = spark.createDataFrame([tuple(map(int, p)) for p in points], POINTS)
    got = {(r.x, r.y): r.cluster_id for r in C.assign_clusters(rows, given).collect()}
    assert got == {tuple(map(int, p)): int(((centers - p) ** 2).sum(1).argmin()) for p in points}
    assert _mostly_skipped(centers, points[:300], lambda a, b: np.sqrt(((b - a) ** 2).sum(1))) < 0.15


def test_groups_keep_labels_under_the_relative_distance(spark):
    r = np.random.default_rng(6)
    middles = r.normal(0, 50, (12, 8))
    centers = middles[r.integers(0, 12, 400)] * r.uniform(0.9, 1.1, (400, 8))
    centers[5], centers[6, 2] = 0, 0
    vectors = np.concatenate([middles[r.integers(0, 12, 200)] * r.uniform(0.8, 1.2, (200, 8)), centers[:10], np.zeros((1, 8))])
    final = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster_id int, features array<double>")
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id long, features array<double>")
    got = {r.id: r.cluster_id for r in C.kmeans_relative_labels(rows, final).collect()}
    assert got == {i: int(C.relative_distances(v, centers).argmin()) for i, v in enumerate(vectors)}
    assert _mostly_skipped(centers, vectors[:200], C.relative_distances) < 0.3


def test_nodes_travel_as_numbers_between_rounds(spark):
    """Ids of any length take the same room in every round's shuffle."""
    names = ["node " + c * 60 for c in "abc"]
    links = spark.createDataFrame([(names[0], names[1]), (names[1], names[0]), (names[1], names[2])], "src string, dst string")
    Gr.checkpoint_root(spark)
    laid, _ = Gr._layout(links, distinct=False, bucket_links=10)
    assert {dict(laid.dtypes)[c] for c in ("src", "dst_number")} == {"bigint"}
    ranks = {r["node"]: r["rank"] for r in Gr.propagate(links, 2).collect()}
    assert ranks == {names[0]: 0.5, names[1]: 0.5, names[2]: 0.5}

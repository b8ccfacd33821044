"""Jobs whose result is not stated by SQL, checked against brute force or their error bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from proglens.plans import growth, longitudinal, measure, networks, scores


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_transfer_components_match_union_find(spark, data_dir):
    moves = [tuple(r) for r in longitudinal.school_changes_between_years(spark, data_dir).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _, a, b, _ in moves:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in {m[1] for m in moves} | {m[2] for m in moves}:
        groups.setdefault(find(v), []).append(v)
    expect = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.school_id: (r.component_id, r.component_size)
           for r in networks.school_transfer_components(spark, data_dir).collect()}
    assert got == expect


def test_pagerank_matches_power_iteration(spark, data_dir):
    moves = [tuple(r) for r in longitudinal.school_changes_between_years(spark, data_dir).collect()]
    nodes = sorted({m[1] for m in moves} | {m[2] for m in moves})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, a, b, k in moves:
        w[idx[a], idx[b]] += k
    out = w.sum(1)
    s = np.full(n, 1 / n)
    for _ in range(1000):
        contrib = sum(s[u] * w[u] / out[u] for u in range(n) if out[u] > 0)
        s = 0.15 / n + 0.85 * (contrib + s[out == 0].sum() / n)
    got = {r.school_id: r.score for r in networks.school_transfer_pagerank(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - s[idx[v]]) for v in nodes) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_peer_neighbors_match_all_pairs(spark, data_dir):
    mix = [tuple(r) for r in networks.level_mix(networks.inputs(spark, data_dir)).collect()]
    expect = set()
    for a in mix:
        near = sorted((math.dist(a[2:], b[2:]), b[0]) for b in mix if b[0] != a[0])[:5]
        expect |= {(a[0], rank, nb) for rank, (_, nb) in enumerate(near, 1)}
    got = {(r.school_id, r.nbr_rank, r.neighbor_id) for r in networks.peer_school_neighbors(spark, data_dir).collect()}
    assert got == expect


def test_knn_handles_sparse_and_tiny_sets(spark):
    from proglens.operators.neighbors import knn
    rows = [(1, 0.0, 0.0, 0.0, 1.0), (2, 1.0, 0.0, 0.0, 0.0), (3, 0.0, 1.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    got = sorted((r.id, r.nbr_rank, r.neighbor_id) for r in knn(df, "id", ["a", "b", "c", "d"], 5).collect())
    assert got == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]


def test_knn_with_hot_duplicates_matches_brute_force(spark):
    import random

    from proglens.operators.neighbors import knn
    rng = random.Random(3)
    grid = [0.0, 0.25, 0.5, 0.75, 1.0]
    # A third of the points share one vector; smaller copies and equal
    # distances test the tie-break on the smaller id.
    rows = [(i, 0.5, 0.5, 0.0, 0.0) for i in range(100, 160)]
    rows += [(i, 0.25, 0.5, 0.0, 0.25) for i in range(10, 13)] + [(i, 0.75, 0.5, 0.0, 0.25) for i in range(20, 23)]
    rows += [(i, *[rng.choice(grid) for _ in range(4)]) for i in range(200, 320)]
    rows += [(1, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    expect = set()
    for p in rows:
        near = sorted((math.dist(p[1:], q[1:]), q[0]) for q in rows if q[0] != p[0])[:5]
        expect |= {(p[0], rank, nb, d) for rank, (d, nb) in enumerate(near, 1)}
    got = {(r.id, r.nbr_rank, r.neighbor_id, r.distance) for r in knn(df, "id", ["a", "b", "c", "d"], 5).collect()}
    assert got == expect


def test_approx_quantiles_rank_bounds(spark, data_dir):
    reps = measure.best_result_per_student_year(spark, data_dir)
    values = {}
    for r in reps.select("test_year", "grade", "overall_ss").collect():
        values.setdefault((r.test_year, r.grade), []).append(r.overall_ss)
    for r in scores.approx_score_quantiles(spark, data_dir).collect():
        v = sorted(values[(r.test_year, r.grade)])
        assert r.n == len(v)
        for q, est in ((0.5, r.p50_est), (0.9, r.p90_est)):
            target = math.ceil(q * len(v))
            lo, hi = v.index(est) + 1, len(v) - v[::-1].index(est)   # ranks occupied by the estimate
            slack = max(1, 0.01 * len(v))
            assert lo - slack <= target <= hi + slack


def test_stratified_sample_small_rate_and_short_strata(spark):
    from proglens.operators.sampling import stratified_sample
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("s"))
    out = stratified_sample(df, ["s"], "k", 0.3, 11)
    counts = {r.s: r[1] for r in out.groupBy("s").count().collect()}
    assert counts == {0: 501, 1: 501, 2: 500}   # ceil(0.3 * 1667) and ceil(0.3 * 1666)
    assert out.select("k").distinct().count() == 1502


def test_risk_model_quality(spark, data_dir):
    p = growth.progress_risk_model(spark, data_dir)
    f = measure.flag_progress(spark, data_dir).where("test_year = 2019 AND met IS NOT NULL")
    rows = p.join(f, "student_id").select("p_met", F.col("met").cast("int")).collect()
    assert len(rows) == f.count() == p.count()
    ps = np.array([r[0] for r in rows])
    ys = np.array([r[1] for r in rows])
    order = np.argsort(ps)
    ranks = np.empty(len(ps))
    ranks[order] = np.arange(1, len(ps) + 1)
    pos = ys == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.62
    assert abs(ps.mean() - ys.mean()) <= 0.05
    assert ((ps >= 0) & (ps <= 1)).all()


def test_growth_percentiles_range(spark, data_dir):
    g = growth.student_growth_percentiles(spark, data_dir)
    stats = g.agg(F.min("sgp"), F.max("sgp"), F.count(F.lit(1))).first()
    assert stats[0] >= 1 and stats[1] <= 99 and stats[2] > 0


def test_on_track_required_level(spark, data_dir):
    rows = growth.time_to_proficiency_on_track(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert r.start_level <= r.required_level <= 4 or r.start_level == 4
        assert r.on_track == (r.level >= r.required_level)


def test_ratings_only_for_published(spark, data_dir):
    rows = growth.school_performance_ratings(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert (r.rating is None) == r.suppressed


def test_profile_clusters_cover_schools(spark, data_dir):
    out = growth.school_profile_clusters(spark, data_dir)
    assert out.select("school_id").distinct().count() == out.count() > 0
    assert set(r.cluster for r in out.collect()) <= set(range(growth.PROFILE_CLUSTERS))


def test_schools_without_a_rate_get_no_profile(spark, data_dir, tmp_path):
    for name in ("academic_results", "cut_scores", "enrollments", "schools", "score_corrections", "student_updates"):
        os.symlink(os.path.join(data_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    results = spark.read.parquet(os.path.join(data_dir, "test_results.parquet"))
    school = growth.school_profile_clusters(spark, data_dir).agg(F.min("school_id")).first()[0]
    students = results.where((F.col("school_id") == school) & (F.col("test_year") == 2019)).select("student_id").distinct()
    earlier = results.where("test_year < 2019").join(students, "student_id", "left_anti")
    results.where("test_year >= 2019").unionByName(earlier.select(results.columns)) \
        .write.parquet(str(tmp_path / "test_results.parquet"))
    out = {r.school_id: r for r in growth.school_profile_clusters(spark, str(tmp_path)).collect()}
    assert out[school].cluster is None and out[school].rate_bp is None and out[school].n > 0
    assert all((r.cluster is None) == (r.rate_bp is None) for r in out.values())

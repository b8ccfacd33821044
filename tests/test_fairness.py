"""School effects, linked scores and unusual gains against plain versions."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from proglens.operators.effects import crossed_effects
from proglens.plans import fairness
from proglens.plans.common import inputs, representative


def _solved(rows, member_pull, group_pull):
    """All effects of members and groups from one dense set of equations."""
    members, groups = ({v: i for i, v in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    x = np.zeros((len(rows), len(members) + len(groups)))
    for i, (m, g, _) in enumerate(rows):
        x[i, members[m]] = x[i, len(members) + groups[g]] = 1
    pull = np.diag([member_pull] * len(members) + [group_pull] * len(groups))
    solution = np.linalg.solve(x.T @ x + pull, x.T @ np.array([r[2] for r in rows], float))
    return {g: solution[len(members) + i] for g, i in groups.items()}


def test_effects_solve_the_equations(spark):
    rnd = np.random.default_rng(2)
    effect = rnd.normal(size=12) * 10
    rows = [(int(m), int(g), float(effect[g] + rnd.normal())) for m in range(300) for g in rnd.integers(0, 12, rnd.integers(1, 5))]
    rows += [(1000, 50, 3.0), (1001, 50, 9.0)]   # a small group that shares no member
    got = {r.g: r for r in crossed_effects(spark.createDataFrame(rows, "m long, g long, y double"), "m", "g", "y", 0.75, 2.0).collect()}
    expected = _solved(rows, 0.75, 2.0)
    assert got.keys() == expected.keys() and max(abs(got[g].effect - e) for g, e in expected.items()) < 1e-8
    assert np.corrcoef([got[g].effect for g in range(12)], effect)[0, 1] > 0.99   # the made-up effects come out
    assert (got[50].n_records, got[50].n_members, got[50].mean_value) == (2, 2, 6.0) and 0 < got[50].effect < 6
    assert crossed_effects(spark.createDataFrame([], "m long, g long, y double"), "m", "g", "y", 1, 1).count() == 0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param} tables")


@pytest.fixture(scope="module")
def reps(spark, folder):
    return representative(inputs(spark, folder)).select("student_id", "school_id", "test_year", "grade", "overall_ss").collect()


def test_school_effects(spark, folder, reps):
    scores = defaultdict(list)
    for r in reps:
        if r.school_id is not None:
            scores[r.test_year, r.grade].append(r.overall_ss)
    rows = [(r.student_id, r.school_id, r.overall_ss - np.mean(scores[r.test_year, r.grade])) for r in reps if r.school_id is not None]
    got = {r.school_id: r for r in fairness.school_effects(spark, folder).collect()}
    # Members in terms of groups, as there are too many students for dense equations.
    schools = {g: i for i, g in enumerate(sorted({g for _, g, _ in rows}))}
    left, right = np.diag([20.0] * len(schools)), np.zeros(len(schools))
    own = defaultdict(list)
    for m, g, y in rows:
        own[m].append((schools[g], y))
    for theirs in own.values():
        at, y = [g for g, _ in theirs], np.array([v for _, v in theirs])
        for i, g in enumerate(at):
            left[g, g] += 1
            right[g] += y[i] - y.sum() / (len(y) + 0.75)
            for h in at:
                left[g, h] -= 1 / (len(y) + 0.75)
    expected = np.linalg.solve(left, right)
    assert got.keys() == schools.keys()
    assert max(abs(got[g].effect - expected[i]) for g, i in schools.items()) < 1e-7


def test_unusual_gains(spark, folder, reps):
    score = {(r.student_id, r.test_year): r for r in reps}
    gains, groups = defaultdict(list), defaultdict(list)
    for (student, year), r in score.items():
        if (student, year - 1) in score:
            gain = r.overall_ss - score[student, year - 1].overall_ss
            gains[year, r.grade].append(gain)
            if r.school_id is not None:
                groups[year, r.school_id, r.grade].append(gain)
    expected = {}
    for (year, school, grade), own in groups.items():
        peers = gains[year, grade]
        if len(own) >= 10 and np.std(peers) > 0:
            z = (np.mean(own) - np.mean(peers)) / (np.std(peers) / math.sqrt(len(own)))
            expected[year, school, grade] = (len(own), np.mean(own), z, math.erfc(z / math.sqrt(2)) / 2)
    got = {(r.test_year, r.school_id, r.grade): r for r in fairness.unusual_score_gains(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for year in {k[0] for k in expected}:
        p = sorted(v[3] for k, v in expected.items() if k[0] == year)
        limit = max((v for i, v in enumerate(p, 1) if v <= 0.05 * i / len(p)), default=-1)
        for k, v in expected.items():
            if k[0] == year:
                assert np.allclose([got[k].n, got[k].mean_gain, got[k].z, got[k].p_value], v, rtol=1e-9)
                assert got[k].flagged == (v[3] <= limit * (1 + 1e-12))


def test_planted_gains_are_flagged_and_chance_is_not(spark, tmp_path, monkeypatch):
    """Made-up scores: school 1 rises by far more than chance gives in one of 60 schools."""
    rnd = np.random.default_rng(3)
    rows = []
    for student in range(60 * 30):
        before = int(rnd.normal(300, 20))
        for year, ss in ((2018, before), (2019, before + int(rnd.normal(10, 15)) + 40 * (student % 60 == 1))):
            rows.append((student, student % 60, year, 4, ss))
    made = spark.createDataFrame(rows, "student_id long, school_id long, test_year int, grade int, overall_ss int")
    monkeypatch.setattr(fairness, "representative", lambda _: made)
    flagged = fairness.unusual_score_gains(spark, str(tmp_path)).where("flagged").collect()
    assert 1 in {r.school_id for r in flagged} and len(flagged) <= 3
    same = fairness.score_concordance(spark, str(tmp_path)).where(F.col("linked_ss").isNull()).count()
    assert same == 0
    twice = made.where("test_year = 2018").unionByName(made.where("test_year = 2018").withColumn("test_year", F.lit(2019)))
    monkeypatch.setattr(fairness, "representative", lambda _: twice)
    assert fairness.score_concordance(spark, str(tmp_path)).where(F.abs(F.col("linked_ss") - F.col("from_ss")) > 1e-9).count() == 0

"""Noisy counts and erasure."""

import datetime as dt
import math
import os
import random
from collections import Counter
from fractions import Fraction

import pytest

from proglens.operators import erasure, noise
from proglens.plans import privacy
from proglens.plans.common import inputs
from proglens.sources.schemas import SCHEMAS


def test_noise_has_the_stated_distribution():
    draw, n = random.Random(3), 60_000
    seen = Counter(noise.discrete_laplace(draw, Fraction(5, 2)) for _ in range(n))
    for x in range(-6, 7):
        assert seen[x] / n == pytest.approx(math.tanh(0.2) * math.exp(-abs(x) / 2.5), rel=0.08)


def test_reconciling_is_least_squares_in_whole_numbers(spark):
    rows = [(1, None, None, 0, 32), (1, 7, None, 1, 29), (1, 7, 1, 2, 10), (1, 7, 2, 2, 11),   # the best fit raises both schools by 3.8
            (2, None, None, 0, 3), (2, 7, None, 1, 3), (2, 7, 1, 2, -2), (2, 7, 2, 2, 5)]      # adds up as it is
    got = noise.reconcile(spark.createDataFrame(rows, "k int, d int, s int, depth int, noisy long"), "k", ["d", "s"])
    assert [r.n for r in got.orderBy("k", "depth", "s").collect()] == [29, 29, 14, 15, 3, 3, -2, 5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_private_counts_add_up_and_stay_near_the_truth(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    true = Counter()
    for r in privacy.level_counts(inputs(spark, data_dir), 2019).collect():
        for unit in (("STATE", None, None), ("DISTRICT", r.district_id, None), ("SCHOOL", r.district_id, r.school_id)):
            true[*unit, r.level] += r["count"]
    release = privacy.private_level_counts(spark, data_dir)
    got = {r[:4]: r.n for r in release.collect()}
    assert release.columns == ["scope", "district_id", "school_id", "level", "n"] and set(got) == set(true) and release.count() == len(got)
    for (scope, district, _, level), n in got.items():
        if scope != "SCHOOL":
            parts = [m for k, m in got.items() if k[0] == "SCHOOL" and k[3] == level and district in (None, k[1])]
            assert n == sum(parts) and abs(n - true[scope, district, None, level]) <= 100
    errors = [abs(n - true[k]) for k, n in got.items() if k[0] == "SCHOOL"]
    assert 2 < sum(errors) / len(errors) < 12 and errors.count(0) < len(errors) / 2
    assert {r[:4]: r.n for r in release.collect()} == got   # reading again draws no new noise
    assert [r.budget for r in privacy.budget_spent(spark, data_dir).collect()] == [1.0]
    with pytest.raises(ValueError, match="budget"):
        privacy.private_level_counts(spark, data_dir, limit=1.5)


def _tables(spark, **rows):
    return {name: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows.get(name, [])], SCHEMAS[name]).coalesce(1)
            for name in erasure.TABLES}


def _change(update_id, student_id, op, day):
    return {"update_id": update_id, "student_id": student_id, "op": op, "updated_at": dt.datetime(2019, 1, day)}


def test_erased_students_stay_erased(spark, tmp_path):
    store = str(tmp_path / "erased")
    result = lambda result_id, student_id: {"result_id": result_id, "student_id": student_id}
    ids = lambda: {name: sorted(r[0] for r in df.collect()) for name, df in erasure.current_tables(spark, store).items()}
    first = _tables(
        spark, student_updates=[_change(1, 1, "I", 1), _change(2, 1, "D", 2), _change(3, 2, "D", 1), _change(4, 2, "I", 1), _change(5, 3, "D", 1)],
        test_results=[result(10, 1), result(10, None), result(10, 3), result(11, 2), result(11, 2), result(12, None)],
        score_corrections=[{"correction_id": 20, "result_id": 10}, {"correction_id": 21, "result_id": 11}],
        enrollments=[{"enrollment_id": 30, "student_id": 1}, {"enrollment_id": 30, "student_id": 1}, {"enrollment_id": 31, "student_id": 2}])
    assert sorted(map(tuple, erasure.erase(first, store).proof.collect())) == [
        (1, "enrollments", 2), (1, "score_corrections", 1), (1, "student_updates", 2), (1, "test_results", 3),
        (3, "score_corrections", 1), (3, "student_updates", 1), (3, "test_results", 3)]
    kept = {"student_updates": [3, 4], "test_results": [11, 11, 12], "score_corrections": [21], "enrollments": [31], "academic_results": []}
    assert ids() == kept

    # Old rows come again without their delete, a late result of student 1 with them; student 3 returns.
    late = _tables(spark, student_updates=[_change(1, 1, "I", 1), _change(6, 3, "I", 9)], test_results=[result(10, None), result(13, 1), result(14, 3)])
    merged = {name: df.unionByName(late[name]) for name, df in erasure.current_tables(spark, store).items()}
    with pytest.raises(Exception, match="stopped"):
        erasure.erase(merged | {"score_corrections": first["score_corrections"].where("assert_true(result_id < 0, 'stopped') IS NULL")}, store)
    assert ids() == kept
    assert erasure.erase(merged, store).outdated == []
    assert ids() == kept | {"student_updates": [3, 4, 6], "test_results": [11, 11, 12, 14]}
    assert [p.name for p in (tmp_path / "erased" / "test_results").iterdir()] == ["batch_id=1"]
    assert erasure.erase(erasure.current_tables(spark, store), store).proof.count() == 0

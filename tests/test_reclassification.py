"""Hazard regression and matching, against brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from proglens.operators.hazards import fit_hazards
from proglens.operators.matching import match_without_replacement, nearest_first
from proglens.plans import reclassification
from proglens.plans.common import inputs, output_path
from proglens.plans.oracles import oracle_sql
from tests.support import assert_same, duckdb_rows

COMPARABLE = f"""
WITH levels AS ({oracle_sql("match_prior_year")}),
ela AS (SELECT * FROM academic_results WHERE upper(trim(subject)) = 'ELA' AND scale_score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY student_id, test_year ORDER BY tested_on DESC, academic_id DESC) = 1),
el AS (SELECT DISTINCT student_id, school_year FROM enrollments WHERE upper(trim(el_status)) = 'EL'),
rfep AS (SELECT student_id, min(school_year) AS y FROM enrollments WHERE upper(trim(el_status)) = 'RFEP' GROUP BY 1),
kinds AS (SELECT student_id, y, true AS exited FROM rfep WHERE EXISTS (SELECT 1 FROM el WHERE el.student_id = rfep.student_id AND school_year < y)
          UNION ALL SELECT student_id, school_year, false FROM el LEFT JOIN rfep USING (student_id) WHERE y IS NULL OR y > school_year),
traits AS (SELECT * FROM student_updates WHERE upper(trim(op)) <> 'D'
           QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT k.student_id, k.y, k.exited, b.grade, l.level, t.sped, b.scale_score, a.scale_score FROM kinds k
JOIN ela b ON b.student_id = k.student_id AND b.test_year = k.y - 1 JOIN ela a ON a.student_id = k.student_id AND a.test_year = k.y
JOIN levels l ON l.student_id = k.student_id AND l.test_year = k.y - 1 LEFT JOIN traits t ON t.student_id = k.student_id"""


def _assert_maximum(fit, rows):
    """Event by event: the slope vanishes at the fit, and the curvature gives its covariance."""
    sets, events, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2:] for r in rows], float)
    slope, information = 0, 0
    for i in np.flatnonzero(events):
        others = x[sets == sets[i]]
        share = np.exp(others @ fit.coefficients)
        share /= share.sum()
        slope += x[i] - share @ others
        information += np.cov(others.T, aweights=share, bias=True)
    assert (fit.n_rows, fit.n_events) == (len(rows), events.sum())
    assert np.abs(slope).max() < 1e-6
    assert fit.covariance == pytest.approx(np.linalg.inv(information), rel=1e-5, abs=1e-9)


def test_hazards_recover_made_up_effects(spark):
    draw = random.Random(1)
    rows = []
    for i in range(4000):
        time, a, b = min(i % 6, 4), draw.randrange(2), draw.gauss(10, 1)
        rows.append((time, bool(draw.random() < 0.03 * (1 + time) * np.exp(-0.7 * a + 0.3 * (b - 10))), a, b))
    fit = fit_hazards(spark.createDataFrame([*rows, (1, True, None, 1.0)], "t int, e boolean, a int, b double"), "t", "e", ["a", "b"])
    _assert_maximum(fit, rows)
    assert fit.coefficients == pytest.approx([-0.7, 0.3], abs=0.25)


@pytest.mark.parametrize("rows", [
    [], [(1, False, 0, 1), (1, False, 1, 0)], [(1, True, 0, 1), (1, False, 0, 2)],
    [(1, True, 0, 0), (1, False, 1, 2), (1, True, 2, 4), (1, False, 1, 2)],
    [(1, True, 1, 0), (1, True, 1, 1), (1, False, 0, 0), (1, False, 0, 1), (1, False, 1, 1)],
], ids=["empty", "no events", "constant", "collinear", "separated"])
def test_hazards_without_a_single_maximum(spark, rows):
    fit = fit_hazards(spark.createDataFrame(rows, "t int, e boolean, a int, b int").coalesce(1), "t", "e", ["a", "b"])
    assert fit.coefficients is None and fit.covariance is None and fit.n_rows == len(rows)


def test_factors_maximize_the_likelihood(spark, sf001):
    got = reclassification.reclassification_factors(spark, sf001).collect()
    rows = reclassification.factor_rows(inputs(spark, sf001)).dropna()
    fit = fit_hazards(rows, "years_in_us", "reclassified", reclassification.FACTORS)
    _assert_maximum(fit, rows.collect())
    assert [r.coefficient for r in got] == pytest.approx(fit.coefficients)
    assert got[3].factor == "PRIOR_LEVEL" and got[3].rate_ratio > 1


def test_nearest_scores_are_paired_first():
    assert list(nearest_first({10: 3, 12: 1}, {10: 1, 12: 2, 30: 5}, 5)) == [(10, 10, 0, 0, 1), (12, 12, 0, 0, 1), (10, 12, 1, 1, 1)]


def _assert_matching(pairs, treated, controls, caliper):
    """Rows are (id, wave, stratum, score); `pairs` maps (id, wave) to the match."""
    used = Counter(m for m in pairs.values() if m is not None)
    assert set(pairs) == {t[:2] for t in treated} and max(used.values()) == 1
    for own, wave, stratum, score in treated:
        suitable = {c[0] for c in controls if c[1:3] == (wave, stratum) and score is not None and abs(c[3] - score) <= caliper}
        assert pairs[own, wave] in suitable if pairs[own, wave] is not None else suitable <= set(used)


def test_matching_uses_nobody_twice_and_leaves_nobody_suitable(spark):
    draw = random.Random(2)
    row = lambda i, wave: (i, wave, draw.choice([True, False, None]), 50 if i % 3 == 0 else draw.randrange(100))
    treated = [row(i, 1 + i % 2) for i in range(500)] + [(500, 1, True, None)]
    controls = [row(i, wave) for i in range(1000, 1450) for wave in (1, 2)]
    frames = [spark.createDataFrame(rows, "k long, w int, s boolean, x int") for rows in (treated, controls)]
    pairs = {(r.k, r.w): r.match_id for r in match_without_replacement(*frames, "k", "w", ["s"], "x", 3).collect()}
    _assert_matching(pairs, treated, controls, 3)
    assert match_without_replacement(frames[0].limit(0), frames[1], "k", "w", ["s"], "x", 3).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effect_pairs_and_their_summary(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    students = duckdb_rows(COMPARABLE, data_dir)[1]
    got = reclassification.reclassification_effect(spark, data_dir).collect()
    assert_same([r[:4] for r in got], [(s[0], s[1], s[6], s[7]) for s in students if s[2]])
    sides = [[(s[0], s[1], s[3:6], s[6]) for s in students if s[2] == exited] for exited in (True, False)]
    _assert_matching({(r.student_id, r.reclass_year): r.match_id for r in got}, *sides, 10)
    scores, matched = {s[:2]: s[6:] for s in students}, [r for r in got if r.match_id is not None]
    assert all(scores[r.match_id, r.reclass_year] == (r.match_before, r.match_after) for r in matched)
    total = spark.read.parquet(output_path(spark, data_dir, "reclassification_effect")).where("reclass_year IS NULL").first()
    assert total.mean_difference == pytest.approx(np.mean([r.score_after - r.score_before - r.match_after + r.match_before for r in matched]))
    assert total.n_pairs == len(matched) and abs(total.gap_before) < 3

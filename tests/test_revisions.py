"""The revised indicator against a full computation at every refresh."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from proglens.operators import progress
from proglens.plans import revisions
from proglens.plans.common import inputs
from proglens.plans.indicator import school_indicator
from proglens.sources.schemas import CUT_SCORES, SCORE_CORRECTIONS, TEST_RESULTS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_equal_full_runs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = {(r.school_id, r.as_of): tuple(r)[2:] for r in revisions.indicator_revisions(spark, data_dir).collect()}
    inp = inputs(spark, data_dir)
    months = sorted({m for _, m in got})
    assert months[0] == dt.datetime(2019, 7, 1) and len(months) > 3
    known: dict = {}
    expected = {}
    for month in revisions._months(months[0], months[-1]):
        now = {r.school_id: (r.n, r.n_met, r.rate_bp, r.suppressed) for r in school_indicator(inp, as_of=month).collect()}
        for school in now.keys() | known.keys():
            if now.get(school) != known.get(school):
                expected[school, month] = now.get(school, (None,) * 4)
        known = now
    assert got == expected
    assert known == {r.school_id: (r.n, r.n_met, r.rate_bp, r.suppressed) for r in school_indicator(inp).collect()}


def test_a_repeated_refresh_changes_nothing(spark, sf001, tmp_path):
    inp, store = inputs(spark, sf001), str(tmp_path)
    months = [dt.datetime(2019, 7, 1), dt.datetime(2019, 8, 1), dt.datetime(2019, 9, 1)]
    rows = lambda: sorted(map(tuple, revisions.published(spark, store, dt.datetime(2019, 10, 1)).collect()), key=str)
    for month in months:
        revisions.refresh_indicator(inp, store, month)
    first = rows()
    for month in (months[2], months[1], months[2]):
        revisions.refresh_indicator(inp, store, month)
    assert rows() == first


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_a_late_row_has_only_its_student_judged_again(spark, tmp_path, monkeypatch, broadcast_ids):
    def result(result_id, student, school, year, score, loaded_at=dt.datetime(2019, 6, 1)):
        row = {"result_id": result_id, "student_id": student, "school_id": school, "test_year": year, "grade": "3",
               "test_type": "SUMMATIVE", "score_status": "SCORED", "overall_ss": score, "loaded_at": loaded_at}
        return tuple(row.get(c) for c in TEST_RESULTS.names)

    # Student 0, the only one of school 2, turns out to have made progress at school 1.
    rows = [result(year * 100 + s, s, 1 if s else 2, year, 150) for s in range(20) for year in (2018, 2019)]
    rows.append(result(999_999, 0, 1, 2019, 250, dt.datetime(2019, 7, 9)))
    inp = SimpleNamespace(
        test_results=spark.createDataFrame(rows, TEST_RESULTS), score_corrections=spark.createDataFrame([], SCORE_CORRECTIONS),
        cut_scores=spark.createDataFrame([(y, 3, lv, 100 * lv, 100 * lv + 99) for y in (2018, 2019) for lv in (1, 2)], CUT_SCORES),
        schools=spark.createDataFrame([(1, 7), (2, 7)], "school_id long, district_id long"))
    revisions.refresh_indicator(inp, str(tmp_path), dt.datetime(2019, 7, 1))
    judged, score_records = [], progress.score_records
    monkeypatch.setattr(revisions, "BROADCAST_IDS", broadcast_ids, raising=False)
    monkeypatch.setattr(progress, "score_records", lambda results: judged.append(results.count()) or score_records(results))
    revised = revisions.refresh_indicator(inp, str(tmp_path), dt.datetime(2019, 8, 1))
    assert {r.school_id: r[2:] for r in revised.collect()} == {1: (20, 1, 500, False), 2: (None,) * 4}
    assert judged == [3]

"""Streaming jobs over landing folders written by the test: final tables, restarts, late rows."""

import datetime as dt

from proglens.operators.corrections import apply_corrections
from proglens.sources.schemas import SCORE_CORRECTIONS
from proglens.streaming import  merges
from tests.support import assert_same

T = dt.datetime


def _result(rid, student, school, year, ttype, status, ss, loaded, completed=None, grade="03"):
    return (rid, student, school, year, grade, ttype, status, completed, None, None, None, None, ss, None, None,
            loaded, f"file_{rid}.csv", None)


def _land(spark, base, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/landing/chunk={i:05d}")
    return f"{base}/landing/chunk=*"


def _cuts(spark):
    return spark.createDataFrame([(2019, 3, lv, 1290 + 100 * (lv - 1), 1389 + 100 * (lv - 1)) for lv in range(1, 5)],
                                 "test_year int, grade int, level int, min_ss int, max_ss int")


def test_corrections_merge_out_of_order_equals_batch(spark, tmp_path):
    base = str(tmp_path)
    results = spark.createDataFrame([(1, "SCORED", 1500, 3), (2, "SCORED", 1400, 2)],
                                    "result_id long, score_status string, overall_ss int, overall_level int")
    newer = (11, 1, "RESCORE", 1600, 4, T(2019, 6, 1), None)
    older = (10, 1, "INVALIDATE", None, None, T(2019, 5, 1), None)
    orphan = (12, 9, "INVALIDATE", None, None, T(2019, 5, 1), None)
    landing = _land(spark, base, [[newer], [older, orphan], [newer]], SCORE_CORRECTIONS)
    merges.start_corrections_merge(spark, landing, results, f"{base}/ov", f"{base}/un", f"{base}/ck",
                                   files_per_batch=1).awaitTermination()
    got = merges.corrected_results_table(spark, results, f"{base}/ov")
    feed = spark.createDataFrame([newer, older, orphan], SCORE_CORRECTIONS)
    expect = apply_corrections(results, feed).select(*got.columns)
    assert_same([tuple(r) for r in got.collect()], [tuple(r) for r in expect.collect()])
    assert [r.result_id for r in spark.read.parquet(f"{base}/un/batch_id=*").collect()] == [9]


def test_student_merge_keeps_newest_and_deletes(spark, tmp_path):
    from proglens.sources.schemas import STUDENT_UPDATES
    base = str(tmp_path)

    def row(u, s, op, t, lang):
        return (u, s, op, t, "Ana", "Diaz", None, "F", "X", lang, False, False, None)

    batches = [[row(2, 7, "U", T(2019, 2, 1), "spanish")], [row(1, 7, "I", T(2019, 1, 1), "english")],
               [row(3, 8, "I", T(2019, 1, 1), "x"), row(4, 8, "D", T(2019, 3, 1), None)],
               [row(2, 7, "U", T(2019, 2, 1), "spanish")]]
    landing = _land(spark, base, batches, STUDENT_UPDATES)
    merges.start_student_updates_merge(spark, landing, f"{base}/ov", f"{base}/ck", files_per_batch=1).awaitTermination()
    got = [(r.student_id, r.home_language) for r in merges.current_students_table(spark, f"{base}/ov").collect()]
    assert got == [(7, "Spanish")]

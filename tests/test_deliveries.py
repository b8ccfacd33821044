"""Re-deliveries that complete a record, separate loads, and long chains of links."""

import datetime as dt

import pytest

from proglens.functions.codes import parse_grade
from proglens.operators.graph import connected_components
from proglens.plans import loaders, measure
from proglens.sources.schemas import SCHEMAS


def _results(spark, folder, rows):
    """Made-up result rows; unnamed columns get plain valid values."""
    base = dict(result_id=1, student_id=5, school_id=7, test_year=2018, grade="03", test_type="SUMMATIVE", score_status="SCORED",
                completed_at=dt.datetime(2018, 3, 1), listening_ss=300, speaking_ss=300, reading_ss=300, writing_ss=300,
                overall_ss=300, overall_level=2, loaded_at=dt.datetime(2018, 4, 1), source_file="a.csv")
    schema = SCHEMAS["test_results"]
    data = [tuple((base | r).get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/test_results.parquet")
    cuts = [(y, 3, lv, lv * 200 - 100, lv * 200 + 99) for y in (2018, 2019) for lv in (1, 2, 3, 4)]
    spark.createDataFrame(cuts, "test_year int, grade int, level int, min_ss int, max_ss int") \
        .select(*[c.name for c in SCHEMAS["cut_scores"].fields]).write.parquet(f"{folder}/cut_scores.parquet")


def test_a_redelivery_that_fills_in_the_score_counts(spark, tmp_path):
    later = dict(loaded_at=dt.datetime(2018, 5, 1))
    _results(spark, tmp_path, [dict(overall_ss=None), later, later | dict(result_id=0, grade="00003")])
    best = measure.best_result_per_student_year(spark, str(tmp_path)).collect()
    assert [(r.result_id, r.overall_ss) for r in best] == [(1, 300)]
    assert {r.result_id: r.grade for r in measure.assign_proficiency_levels(spark, str(tmp_path)).collect()} == {0: 3, 1: 3}


def test_loads_keep_apart_and_need_no_bad_rows(spark, tmp_path):
    for name, year in (("x", 2018), ("y", 2019)):
        _results(spark, tmp_path / name / "tables", [dict(test_year=year, completed_at=dt.datetime(year, 3, 1))])
        loaded = loaders.load_test_results(spark, str(tmp_path / name / "tables")).collect()
        assert [r.test_year for r in loaded] == [year]


@pytest.mark.parametrize(("text", "grade"), [("00003", 3), (" 012 ", 12), ("13", None), ("KN", 0), ("000", 0), ("100", None)])
def test_grades(spark, text, grade):
    assert spark.createDataFrame([(text,)], "g string").select(parse_grade("g")).first()[0] == grade


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1500).selectExpr("id AS src", "id + 1 AS dst")
    assert {r.label for r in connected_components(chain).select("label").distinct().collect()} == {0}

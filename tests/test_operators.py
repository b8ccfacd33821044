"""Edge cases of the building blocks on small rows built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from proglens.functions.codes import parse_grade, rate_bp
from proglens.operators import progress
from proglens.operators.corrections import DECIDER, apply_corrections, correction_histories, corrected_view, merge_corrections
from proglens.operators.dedup import first_copy, pick_max
from proglens.operators.enrollment import merge_spells
from proglens.operators.levels import band_by_thresholds, check_bands, with_level
from proglens.operators.stats import midrank_percentile, nearest_rank_percentiles
from proglens.operators.students import current_view, latest_rows, merge_current, merge_timeline, timeline, version_view, versions
from tests.support import spark_rows

T = dt.datetime


def test_parse_grade_spellings(spark):
    df = spark.createDataFrame([(g,) for g in ["KN", "K", "k", " 03 ", "3", "03", "12 ", "00", "0", "PK", "UG",
                                               "13", None, "", "1a"]], "g string")
    got = [r[0] for r in df.select(parse_grade("g")).collect()]
    assert got == [0, 0, 0, 3, 3, 3, 12, 0, 0, None, None, None, None, None, None]


def test_rate_bp_floors_and_guards_zero(spark):
    df = spark.createDataFrame([(2, 3), (0, 5), (1, 0), (7, 7)], "m long, n long")
    assert [r[0] for r in df.select(rate_bp("m", "n")).collect()] == [6666, 0, None, 10000]


def test_pick_max_tie_break_and_null_last(spark):
    df = spark.createDataFrame([
        (1, 2019, 10, T(2019, 3, 1)), (1, 2019, 11, T(2019, 3, 1)),   # same time: higher id wins
        (2, 2019, 20, None), (2, 2019, 21, T(2019, 2, 1)),            # null time loses
        (3, 2019, 30, None), (3, 2019, 31, None),                     # both null: higher id
    ], "s long, y int, r long, c timestamp_ntz")
    got = pick_max(df, ["s", "y"], [F.col("c").isNotNull(), F.col("c"), F.col("r")], ["r"]).collect()
    assert sorted((row.s, row.r) for row in got) == [(1, 11), (2, 21), (3, 31)]


def test_first_copy_keeps_earliest_arrival(spark):
    df = spark.createDataFrame([(1, None, T(2019, 1, 1)), (1, 7, T(2019, 5, 1)), (1, None, T(2019, 1, 1))],
                               "result_id long, school_id long, loaded_at timestamp_ntz")
    assert [tuple(r) for r in first_copy(df).collect()] == [(1, None, T(2019, 1, 1))]


def _cuts(spark):
    rows = [(2019, 3, 1, 1290, 1394), (2019, 3, 2, 1395, 1439), (2019, 3, 3, 1440, 1489), (2019, 3, 4, 1490, 1610)]
    return spark.createDataFrame(rows, "test_year int, grade int, level int, min_ss int, max_ss int")


def test_with_level_bounds_inclusive(spark):
    df = spark.createDataFrame([(2019, 3, s) for s in [1289, 1290, 1394, 1395, 1610, 1611, 0, -1, 9999]],
                               "test_year int, grade int, overall_ss int")
    got = {r.overall_ss: r.level for r in with_level(df, _cuts(spark)).collect()}
    assert got == {1289: None, 1290: 1, 1394: 1, 1395: 2, 1610: 4, 1611: None, 0: None, -1: None, 9999: None}


def test_overlapping_bands_rejected(spark):
    bad = _cuts(spark).unionByName(spark.createDataFrame([(2019, 3, 5, 1600, 1700)], _cuts(spark).schema))
    with pytest.raises(ValueError):
        check_bands(bad)
    check_bands(_cuts(spark))


def test_half_open_thresholds(spark):
    df = spark.createDataFrame([(99999.99,), (100000.0,), (None,), (400000.0,)], "s double")
    got = [r[0] for r in df.select(band_by_thresholds("s", [100000.0, 200000.0, 300000.0, 400000.0])).collect()]
    assert got == [1, 2, None, 5]


def test_prior_year_needs_adjacent_year(spark):
    df = spark.createDataFrame([(1, 2016, 2, 5), (1, 2018, 3, 5), (1, 2019, 4, 6)],
                               "student_id long, test_year int, level int, school_id long")
    got = {r.test_year: (r.prior_level, r.prior_school_id)
           for r in progress.pair_prior_year(df).collect()}
    assert got == {2016: (None, None), 2018: (None, None), 2019: (3, 5)}


def test_progress_flag_examples(spark):
    df = spark.createDataFrame([(3, 2), (3, 3), (4, 4), (3, 4), (4, None)], "level int, prior_level int")
    assert [r.met for r in progress.flag_progress(df).collect()] == [True, False, True, False, None]


def test_counts_skip_unknown_flags_and_empty_groups(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", True), ("b", False)], "g string, met boolean")
    got = {r.g: (r.n, r.n_met, r.rate_bp) for r in progress.progress_counts(df, ["g"]).collect()}
    assert got == {"b": (2, 1, 5000)}


def test_suppression_threshold(spark):
    df = spark.createDataFrame([("a", 9, 5, 5555), ("b", 10, 5, 5000)], "g string, n long, n_met long, rate_bp long")
    got = {r.g: (r.n, r.n_met, r.rate_bp, r.suppressed) for r in progress.suppress_small(df).collect()}
    assert got == {"a": (None, None, None, True), "b": (10, 5, 5000, False)}


def test_rollup_null_subgroup_differs_from_subtotal(spark):
    df = spark.createDataFrame([(2019, 1, 10, None, True), (2019, 1, 10, "X", False)],
                               "test_year int, district_id long, school_id long, ethnicity string, met boolean")
    rows = progress.rollup_rates(df).collect()
    school_rows = [(r.by_ethnicity, r.ethnicity, r.n) for r in rows if r.scope == "SCHOOL"]
    assert sorted(school_rows, key=str) == sorted([(False, None, 2), (True, None, 1), (True, "X", 1)], key=str)


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "student_id long, test_year int, level int, school_id long")
    out = progress.flag_progress(progress.pair_prior_year(df))
    assert out.count() == 0 and "met" in out.columns


def test_corrections_latest_decides_and_restore(spark):
    res = spark.createDataFrame([(1, "SCORED", 1500, 3), (2, "SCORED", 1400, 2), (3, "SCORED", 1300, 1)],
                                "result_id long, score_status string, overall_ss int, overall_level int")
    corr = spark.createDataFrame([
        (10, 1, "rescore ", 1600, None, T(2019, 5, 1)), (11, 1, "INVALIDATE", None, None, T(2019, 4, 1)),
        (12, 2, "INVALIDATE", None, None, T(2019, 5, 1)), (13, 2, "RESTORE", None, None, T(2019, 5, 1)),
        (14, 9, "INVALIDATE", None, None, T(2019, 5, 1)),
        (10, 1, "rescore ", 1600, None, T(2019, 5, 1)),   # a repeated feed row
    ], "correction_id long, result_id long, action string, new_overall_ss int, new_level int, corrected_at timestamp_ntz")
    got = {r.result_id: tuple(r)[1:] for r in apply_corrections(res, corr).collect()}
    assert got == {1: ("SCORED", 1600, None, 10, True),
                   2: ("SCORED", 1400, 2, 13, True), 3: ("SCORED", 1300, 1, None, False)}


def test_correction_history_order_copies_and_ties(spark):
    feed = spark.createDataFrame([
        (3, 1, " rescore", 1500, T(2019, 4, 2)), (3, 1, " rescore", 1500, T(2019, 4, 2)),  # a copy
        (1, 1, "Invalidate ", None, T(2019, 4, 2)),                                      # same time, lower id
        (2, 1, "RESTORE", None, T(2019, 5, 1)),
        (9, 2, "rescore", None, T(2019, 3, 1)),
    ], "correction_id long, result_id long, action string, new_overall_ss int, corrected_at timestamp_ntz")
    got = {r.result_id: r for r in correction_histories(feed).collect()}
    assert [(h.correction_id, h.action) for h in got[1].history] == [(1, "INVALIDATE"), (3, "RESCORE"),
                                                                      (2, "RESTORE")]
    assert (got[1].n_corrections, got[1].final_action) == (3, "RESTORE")
    assert got[1].history[1].new_overall_ss == 1500
    assert (got[2].n_corrections, got[2].final_action, got[2].history[0].new_overall_ss) == (1, "RESCORE", None)


def test_spells_merge_touching_and_open(spark):
    D = dt.date
    df = spark.createDataFrame([
        (1, 1, 5, D(2018, 8, 1), D(2018, 12, 31)), (2, 1, 5, D(2019, 1, 1), D(2019, 3, 1)),   # touching
        (3, 1, 5, D(2019, 3, 3), None), (4, 1, 5, D(2019, 4, 1), D(2019, 5, 1)),             # gap, then inside open
        (5, 1, 6, D(2018, 8, 1), D(2018, 9, 1)),
    ], "enrollment_id long, student_id long, school_id long, entry_date date, exit_date date")
    got = sorted(tuple(r) for r in merge_spells(df).collect())
    assert got == [(1, 5, D(2018, 8, 1), D(2019, 3, 1), 2), (1, 5, D(2019, 3, 3), None, 2),
                   (1, 6, D(2018, 8, 1), D(2018, 9, 1), 1)]


FEED = "update_id long, student_id long, op string, updated_at timestamp_ntz, first_name string, last_name string, " \
       "birth_date date, gender string, ethnicity string, home_language string, sped boolean, econ_disadv boolean, " \
       "us_entry_date date"


def _feed(spark, rows):
    full = [(u, s, op, t, "Ana", "Diaz", None, "F", "HISPANIC", lang, False, True, None) for u, s, op, t, lang in rows]
    return spark.createDataFrame(full, FEED)


def test_versions_equal_times_and_delete(spark):
    feed = _feed(spark, [(1, 7, "I", T(2019, 1, 1), "spanish"), (2, 7, "U", T(2019, 1, 1), "Spanish"),
                         (3, 7, "D", T(2019, 2, 1), None), (4, 8, "I", T(2019, 1, 1), "x")])
    got = {r.update_id: (r.valid_from, r.valid_to, r.is_current) for r in versions(feed).collect()}
    assert got == {1: (T(2019, 1, 1), T(2019, 1, 1), False), 2: (T(2019, 1, 1), T(2019, 2, 1), False),
                   4: (T(2019, 1, 1), None, True)}


def test_current_rows_in_any_batch_order(spark):
    rows = [(1, 7, "I", T(2019, 1, 1), " haitian creole"), (2, 7, "D", T(2019, 3, 1), None),
            (3, 8, "I", T(2019, 1, 1), "spanish"), (4, 8, "U", T(2019, 2, 1), "vietnamese")]
    at_once = current_view(latest_rows(_feed(spark, rows)))
    late_first = latest_rows(_feed(spark, rows[2:]))
    merged = merge_current(merge_current(late_first, _feed(spark, rows[:2])), _feed(spark, rows[:1]))
    expect = sorted((r.student_id, r.home_language) for r in at_once.collect())
    assert expect == [(8, "Vietnamese")]
    assert sorted((r.student_id, r.home_language) for r in current_view(merged).collect()) == expect


def test_versions_in_any_batch_order(spark):
    rows = [(1, 7, "I", T(2019, 1, 1), "a"), (2, 7, "U", T(2019, 2, 1), "b"), (3, 7, "D", T(2019, 3, 1), None),
            (4, 7, "I", T(2019, 4, 1), "c"), (5, 8, "I", T(2019, 1, 1), "d"), (6, 8, "U", T(2019, 1, 1), "e"), (7, None, "I", T(2019, 1, 1), "f")]
    expect = spark_rows(versions(_feed(spark, rows)))
    assert len(expect) == 6
    for order in ([[3, 6], [0, 5], [1, 2, 4], [0, 5]], [[2], [1], [0], [3], [4, 5, 6], [2]]):
        stored = timeline(_feed(spark, []))
        for batch in order:
            stored = merge_timeline(stored, _feed(spark, [rows[i] for i in batch])).checkpoint()
        assert spark_rows(version_view(stored)) == expect


def test_corrections_merge_in_any_batch_order(spark):
    results = spark.createDataFrame([(i, "SCORED", 1500, 3) for i in range(1, 6)],
                                    "result_id long, score_status string, overall_ss int, overall_level int")
    feed = [(1, 1, "rescore", 1600, None, T(2019, 1, 1)), (2, 1, " RESTORE", None, None, T(2019, 2, 1)), (3, 2, "INVALIDATE", None, None, T(2019, 1, 1)),
            (4, 3, "INVALIDATE", None, None, T(2019, 1, 1)), (5, 3, "RESCORE", 1700, 4, T(2019, 1, 1)), (6, 9, "RESCORE", 1, 1, T(2019, 1, 1)),
            (7, 4, "RESCORE", 1200, None, T(2019, 1, 1))]
    batch = lambda ids: spark.createDataFrame([feed[i] for i in ids], "correction_id long, result_id long, action string, new_overall_ss int, new_level int, corrected_at timestamp_ntz")
    columns = ["result_id", "score_status", "overall_ss", "overall_level", "corrected", "last_correction_id"]
    expect = spark_rows(apply_corrections(results, batch(range(7))).select(columns))
    assert expect[:4] == [(1, "SCORED", 1500, 3, True, 2), (2, "INVALIDATED", 1500, 3, True, 3), (3, "SCORED", 1700, 4, True, 5), (4, "SCORED", 1200, None, True, 7)]
    for order in ([[1, 4], [0, 3, 6], [2, 5], [0, 3, 6]], [[0], [1, 2, 3], [4, 5, 6], [0]]):
        stored = results.selectExpr("*", f"CAST(null AS {DECIDER}) AS decider")
        for ids in order:
            stored = merge_corrections(stored, batch(ids)).checkpoint()
        assert spark_rows(corrected_view(stored).select(columns)) == expect


def test_nearest_rank_and_midrank(spark):
    df = spark.createDataFrame([(1, v) for v in [10, 20, 20, 30, 40]], "g int, v int")
    p = nearest_rank_percentiles(df, ["g"], "v", {"p25": 25, "p50": 50, "p75": 75}).first()
    assert (p.p25, p.p50, p.p75) == (20, 20, 30)
    ranks = {(r.v, r.peer_pct) for r in midrank_percentile(df, ["g"], "v").collect()}
    # 20: lower 1, one other equal -> 100 * 1.5 / 4 = 37.5 -> 38
    assert ranks == {(10, 0), (20, 38), (30, 75), (40, 100)}
    single = spark.createDataFrame([(2, 5)], "g int, v int")
    assert midrank_percentile(single, ["g"], "v").first().peer_pct == 50


def test_max_before_matches_brute_force(spark):
    import random
    from proglens.operators.scan import max_before
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 40), rnd.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, arrival int, v int")
    got = {r.id: r.m for r in max_before(df, "arrival", "v", "m", buckets=7).collect()}
    for i, a, _ in rows:
        earlier = [v for _, b, v in rows if b < a]
        assert got[i] == (max(earlier) if earlier else None)


def test_max_before_holds_without_shared_exchanges(spark):
    """Many keys in many partitions, with each plan node run on its own."""
    from proglens.operators.scan import max_before
    n = 200_000
    df = spark.range(n).selectExpr("id", "id * 7919 % 200003 AS arrival", "id * 7919 % 200003 AS v").repartition(16)
    switches = ("spark.sql.exchange.reuse", "spark.sql.adaptive.enabled")
    before = {name: spark.conf.get(name) for name in switches}
    try:
        for name in switches:
            spark.conf.set(name, "false")
        got = {r.id: r.m for r in max_before(df, "arrival", "v", "m").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # The value rises with the order, so each row sees the one just before it.
    arrivals = sorted((i * 7919 % 200003, i) for i in range(n))
    assert got == {i: before and before[0] for before, (_, i) in zip([None, *arrivals], arrivals)}


def test_peer_search_compares_as_many_vectors_at_any_size():
    from proglens.operators.neighbors import first_width
    for n in (3_000, 30_000, 3_000_000):
        assert 4.9 < n * first_width(n, 4, 5) ** 3 < 5.1
    assert first_width(0, 4, 5) == first_width(3, 4, 5) == 1.0

"""Enrollment-based jobs: spells, full-year attribution, rosters and participation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code, el_flag, rate_bp
from proglens.operators.dedup import first_copy, pick_max
from proglens.operators.enrollment import covers, merge_spells, valid_enrollments
from proglens.plans.common import REPORT_YEAR, inputs, representative, student_attributes

# School years covered by the full-academic-year report.
FAY_YEARS = (2016, 2017, 2018, 2019)
# Day in spring on which the participation roster is taken.
PARTICIPATION_DAY = dt.date(2019, 3, 15)
# English learners who entered US schools on or before this day have six or more years by 2019.
LONG_TERM_ENTRY = dt.date(2013, 6, 30)


def enrollment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's overlapping or adjacent enrollment rows at a school merged into spells."""
    return merge_spells(valid_enrollments(inputs(spark, data_dir).enrollments))


def full_academic_year_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students enrolled at one school without a break from October 1 to May 1 of a school year."""
    spells = merge_spells(valid_enrollments(inputs(spark, data_dir).enrollments))
    years = spells.withColumn("school_year", F.explode(F.array(*[F.lit(y) for y in FAY_YEARS])))
    census = F.make_date(F.col("school_year") - 1, F.lit(10), F.lit(1))
    checkpoint = F.make_date(F.col("school_year"), F.lit(5), F.lit(1))
    full = (F.col("spell_start") <= census) & (F.col("spell_end").isNull() | (F.col("spell_end") >= checkpoint))
    return years.where(full).select("student_id", "school_id", F.col("school_year").cast("int")).distinct()


def school_at_test_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test record matched to the school where the student was enrolled on the test date."""
    inp = inputs(spark, data_dir)
    dated = inp.test_results.where(F.col("student_id").isNotNull() & F.col("completed_at").isNotNull())
    recs = first_copy(dated.select("result_id", "student_id", "school_id", "test_year", "completed_at", "loaded_at")) \
        .withColumn("_day", F.to_date("completed_at"))
    enr = valid_enrollments(inp.enrollments).select(
        "student_id", F.col("school_year").alias("test_year"), "entry_date", "exit_date",
        "enrollment_id", F.col("school_id").alias("_enrolled"))
    matched = recs.join(enr, ["student_id", "test_year"], "left") \
        .where(F.col("entry_date").isNull() | covers(F.col("_day")))
    best = matched.groupBy("result_id", "student_id", "school_id").agg(
        F.max_by("_enrolled", F.struct("entry_date", "enrollment_id")).alias("enrolled_school_id"))
    # Records whose only candidate spells miss the test date still get a row.
    out = recs.select("result_id", "student_id", "school_id").join(
        best.select("result_id", "enrolled_school_id"), "result_id", "left")
    return out.select("result_id", "student_id", F.col("school_id").alias("tested_school_id"),
                      "enrolled_school_id",
                      F.coalesce(F.col("school_id") == F.col("enrolled_school_id"), F.lit(False)).alias("same_school"))


def enrollment_test_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and year, English learners on the roster versus students with a summative record."""
    inp = inputs(spark, data_dir)
    enrolled = inp.enrollments.where(el_flag("el_status")).select(
        "school_id", "school_year", "student_id").distinct().withColumn("_e", F.lit(True))
    tested = inp.test_results.where((clean_code("test_type") == "SUMMATIVE") & F.col("student_id").isNotNull()
                                    & F.col("school_id").isNotNull()).select(
        "school_id", F.col("test_year").alias("school_year"), "student_id").distinct().withColumn("_t", F.lit(True))
    both = enrolled.join(tested, ["school_id", "school_year", "student_id"], "full")
    return both.groupBy("school_id", "school_year").agg(
        F.count_if(F.col("_e") & F.col("_t")).alias("n_both"),
        F.count_if(F.col("_e") & F.col("_t").isNull()).alias("n_enrolled_only"),
        F.count_if(F.col("_t") & F.col("_e").isNull()).alias("n_tested_only"))


def participation_rate(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Per school, the share of enrolled English learners who took the summative test."""
    inp = inputs(spark, data_dir)
    roster = valid_enrollments(inp.enrollments).where(
        (F.col("school_year") == year) & el_flag("el_status") & covers(PARTICIPATION_DAY)
    ).select("school_id", "student_id").distinct()
    took = inp.test_results.where((F.col("test_year") == year) & (clean_code("test_type") == "SUMMATIVE")
                                  & (clean_code("score_status") != "NOT_TESTED")) \
        .select("student_id").where(F.col("student_id").isNotNull()).distinct().withColumn("_took", F.lit(True))
    rows = roster.join(took, "student_id", "left")
    agg = rows.groupBy("school_id").agg(F.count(F.lit(1)).alias("n_enrolled"),
                                        F.count_if(F.col("_took").isNotNull()).alias("n_tested"))
    return agg.withColumn("rate_bp", rate_bp("n_tested", "n_enrolled"))


def years_as_el(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many school years each student was enrolled as an English learner."""
    els = inputs(spark, data_dir).enrollments.where(el_flag("el_status"))
    agg = els.groupBy("student_id").agg(
        F.countDistinct("school_year").cast("int").alias("n_years"),
        F.min("school_year").alias("first_year"), F.max("school_year").alias("last_year"))
    return agg.withColumn("gap", F.col("n_years") < F.col("last_year") - F.col("first_year") + 1)


def recently_arrived_els(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """`year` testers who had been in US schools for less than a year on their test date."""
    inp = inputs(spark, data_dir)
    reps = representative(inp).where((F.col("test_year") == year) & F.col("completed_at").isNotNull())
    attrs = student_attributes(inp, ["us_entry_date"]).select("student_id", "us_entry_date") \
        .where(F.col("us_entry_date").isNotNull())
    rows = reps.join(attrs, "student_id").withColumn(
        "days_in_us", F.datediff(F.to_date("completed_at"), F.col("us_entry_date")))
    return rows.where(F.col("days_in_us") < 365).select("student_id", "school_id", "us_entry_date", "days_in_us")


def long_term_els(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Students still English learners in `year` after six or more years in US schools."""
    inp = inputs(spark, data_dir)
    els = inp.enrollments.where((F.col("school_year") == year) & el_flag("el_status")).select("student_id").distinct()
    attrs = student_attributes(inp, ["us_entry_date"]).where(F.col("us_entry_date") <= F.lit(LONG_TERM_ENTRY)).select(
        "student_id", "us_entry_date")
    latest = pick_max(representative(inp), ["student_id"], [F.col("test_year")], ["test_year", "level"])
    return els.join(attrs, "student_id").join(latest, "student_id", "left").select(
        "student_id", "us_entry_date", F.col("test_year").alias("latest_year"), F.col("level").alias("latest_level"))

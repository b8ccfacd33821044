"""Student-level histories across years: histories, streaks, moves, retests, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code, el_flag
from proglens.operators import progress
from proglens.operators.dedup import first_copy
from proglens.plans.common import REPORT_YEAR, flags, inputs, prior_pairs, representative
from proglens.plans.measure import assign_proficiency_levels


def student_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student with the ordered yearly levels and schools."""
    reps = representative(inputs(spark, data_dir))
    hist = reps.groupBy("student_id").agg(F.array_sort(F.collect_list(
        F.struct("test_year", "school_id", "level", "overall_ss"))).alias("history"))
    return hist.select("student_id", F.size("history").alias("n_years"),
                       F.col("history")[0]["level"].alias("first_level"),
                       F.element_at("history", -1)["level"].alias("last_level"), "history")


def progress_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive years in which each student met the progress criterion."""
    f = flags(inputs(spark, data_dir)).where(F.col("met").isNotNull()).select("student_id", "test_year", "met")
    per_student = f.groupBy("student_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_flagged"), F.count_if("met").cast("int").alias("n_met"))
    # Consecutive met years share test_year - row_number among the met years.
    met_years = f.where("met").withColumn(
        "_island", F.col("test_year") - F.row_number().over(
            Window.partitionBy("student_id").orderBy("test_year")))
    streaks = met_years.groupBy("student_id", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("_len"), F.max("test_year").alias("_end"))
    best = streaks.groupBy("student_id").agg(
        F.max_by(F.struct("_len", "_end"), F.struct("_len", "_end")).alias("_best"))
    out = per_student.join(best, "student_id", "left")
    return out.select("student_id", "n_flagged", "n_met",
                      F.coalesce(F.col("_best._len"), F.lit(0)).alias("longest_streak"),
                      F.col("_best._end").alias("streak_end"))


def reclassification_candidates(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Current English learners whose `year` representative record reached the top level."""
    inp = inputs(spark, data_dir)
    top = representative(inp).where((F.col("test_year") == year) & (F.col("level") == progress.TOP_LEVEL))
    els = inp.enrollments.where((F.col("school_year") == year) & el_flag("el_status")).select("student_id")
    return top.join(els, "student_id", "left_semi").select(
        "student_id", "school_id", "overall_ss",
        F.least("listening_ss", "speaking_ss", "reading_ss", "writing_ss").alias("min_domain"))


def students_not_retested(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Students with a representative record in `year - 1` and none in `year`."""
    reps = representative(inputs(spark, data_dir)).where(F.col("test_year").isin(year - 1, year))
    prior = reps.where(F.col("test_year") == year - 1)
    cur = reps.where(F.col("test_year") == year).select("student_id")
    return prior.join(cur, "student_id", "left_anti").select(
        "student_id", F.col("school_id").alias("prior_school_id"), F.col("level").alias("prior_level"))


def school_changes_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of representative records between schools from one year to the next, per school pair."""
    return school_moves(prior_pairs(inputs(spark, data_dir)))


def school_moves(pairs: DataFrame) -> DataFrame:
    moved = pairs.where(F.col("prior_school_id").isNotNull() & F.col("school_id").isNotNull()
                        & (F.col("prior_school_id") != F.col("school_id")))
    return moved.groupBy("test_year", "prior_school_id", "school_id").agg(
        F.count(F.lit(1)).alias("n_students"))


def retest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with two or more distinct summative records in a year, and which record wins."""
    inp = inputs(spark, data_dir)
    recs = first_copy(inp.test_results.where((clean_code("test_type") == "SUMMATIVE") & F.col("student_id").isNotNull())
                      .select("result_id", "student_id", "test_year", "score_status", "completed_at", "loaded_at"))
    multi = recs.groupBy("student_id", "test_year").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(clean_code("score_status") == "SCORED").alias("n_scored"),
        (F.count("completed_at") > F.countDistinct("completed_at")).alias("same_time")
    ).where(F.col("n_records") >= 2)
    chosen = representative(inp).select("student_id", "test_year", F.col("result_id").alias("chosen_result_id"))
    return multi.join(chosen, ["student_id", "test_year"], "left").select(
        "student_id", "test_year", "n_records", "n_scored", "chosen_result_id", "same_time")


def level_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summative records whose vendor-reported level disagrees with the cut-score level."""
    lv = assign_proficiency_levels(spark, data_dir)
    return lv.where(F.col("level").isNotNull() & F.col("vendor_level").isNotNull()
                    & (F.col("level") != F.col("vendor_level"))).select(
        "result_id", "test_year", "grade", "overall_ss", "level", "vendor_level",
        (F.col("vendor_level") - F.col("level")).alias("diff"))

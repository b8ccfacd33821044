"""The core progress measure, step by step, over the whole results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code, parse_grade
from proglens.operators import progress
from proglens.operators.dedup import first_copy
from proglens.operators.levels import with_level
from proglens.plans.common import flags, inputs, prior_pairs, representative, school_districts, student_attributes


def best_result_per_student_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single valid scored summative record that represents each student in each year."""
    reps = representative(inputs(spark, data_dir))
    return reps.select("student_id", "test_year", "result_id", "school_id", "grade",
                       "completed_at", "overall_ss")


def assign_proficiency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct summative record with a score, banded into its cut-score level."""
    inp = inputs(spark, data_dir)
    scored = inp.test_results.where((clean_code("test_type") == "SUMMATIVE") & F.col("overall_ss").isNotNull())
    records = first_copy(scored, ["test_year", "grade", "overall_ss", "overall_level"]) \
        .withColumn("grade", parse_grade("grade"))
    return with_level(records, inp.cut_scores).select(
        "result_id", "test_year", "grade", "overall_ss", "level",
        F.col("overall_level").alias("vendor_level"))


def match_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student-year's level next to the level from exactly the year before."""
    return prior_pairs(inputs(spark, data_dir)).select(
        "student_id", "test_year", "school_id", "level", "prior_level", "prior_school_id")


def flag_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each matched student-year made progress (level rose or reached the top)."""
    return flags(inputs(spark, data_dir)).select(
        "student_id", "test_year", "school_id", "level", "prior_level", "met")


def school_progress_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress rate per school and year, unsuppressed, corrections not applied."""
    return progress.progress_counts(flags(inputs(spark, data_dir)), ["test_year", "school_id"]) \
        .select("test_year", "school_id", "n", "n_met", "rate_bp")


def _rollup_input(inp) -> DataFrame:
    f = flags(inp).where(F.col("met").isNotNull())
    eth = student_attributes(inp, ["ethnicity"]).select(
        "student_id", F.upper(F.trim("ethnicity")).alias("ethnicity"))
    return f.join(school_districts(inp), "school_id", "left").join(eth, "student_id", "left")


def progress_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per year at state, district and school level, overall and by ethnicity."""
    return progress.rollup_rates(_rollup_input(inputs(spark, data_dir)))


def suppress_small_groups(spark: SparkSession, data_dir: str, min_n: int = progress.MIN_N) -> DataFrame:
    """The rollup with cells below the publication minimum hidden and flagged."""
    return progress.suppress_small(progress_rollup(spark, data_dir), min_n)


def level_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students moving between each pair of levels from one year to the next."""
    return progress.transitions(prior_pairs(inputs(spark, data_dir)))

"""The published 2019 indicator: corrections applied, one record per student and year.

A student counts at the school of their 2019 record when they have valid
records in both 2018 and 2019. Schools and districts with fewer than ten
counted students are suppressed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code
from proglens.operators import progress
from proglens.operators.corrections import DECIDER, apply_corrections, corrected_view, merge_corrections, unmatched_corrections
from proglens.operators.dedup import first_copy
from proglens.plans.common import REPORT_YEAR, inputs, output_path, school_districts
from proglens.sources.store import write_table
from proglens.streaming.sinks import merge_batch

# Moment after which rows and corrections count as late for the 2019 report.
REPORT_CUTOFF = dt.datetime(2019, 7, 1)


def corrected_records(inp, years=None, as_of: dt.datetime | None = None) -> DataFrame:
    """First-arrived copy of each result with the deciding correction applied.

    `years` prunes to those test years before anything else (copies of a
    result never differ in test_year). `as_of` keeps only rows and
    corrections that had arrived by that moment.
    """
    results, corrections = inp.test_results, inp.score_corrections
    if years is not None:
        results = results.where(F.col("test_year").isin(*years))
    if as_of is not None:
        results = results.where(F.col("loaded_at") <= F.lit(as_of))
        corrections = corrections.where(F.col("corrected_at") <= F.lit(as_of))
    return apply_corrections(progress.score_records(results), corrections)


def indicator_students(inp, year: int = REPORT_YEAR, as_of=None, require_school=True) -> DataFrame:
    """Counted students of `year`: level in `year` and `year - 1`, met, school of the current record."""
    recs = corrected_records(inp, years=(year - 1, year), as_of=as_of)
    reps = progress.representative_records(
        progress.summative_candidates(recs, inp.cut_scores, require_school))
    cur = reps.where(F.col("test_year") == year).select(
        "student_id", "school_id", F.col("level").alias(f"level_{year}"))
    prior = reps.where(F.col("test_year") == year - 1).select(
        "student_id", F.col("level").alias(f"level_{year - 1}"))
    both = cur.join(prior, "student_id")
    return both.withColumn("met", progress.progress_met(f"level_{year}", f"level_{year - 1}"))


def school_indicator(inp, year: int = REPORT_YEAR, as_of=None) -> DataFrame:
    return school_figures(inp, indicator_students(inp, year, as_of))


def school_figures(inp, students: DataFrame) -> DataFrame:
    """The published figures of the schools of these counted students."""
    counts = progress.progress_counts(students, ["school_id"])
    per_school = counts.join(school_districts(inp), "school_id")
    return progress.suppress_small(per_school).select(
        "school_id", "district_id", "n", "n_met", "rate_bp", "suppressed")


def school_progress_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """School-level 2019 indicator; writes the indicator and the student detail it used."""
    inp = inputs(spark, data_dir)
    write_table(indicator_students(inp), output_path(spark, data_dir, "indicator_students_2019"))
    return write_table(school_indicator(inp), output_path(spark, data_dir, "school_indicator_2019"))


def district_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-level 2019 indicator over every counted student of the district's schools."""
    inp = inputs(spark, data_dir)
    students = indicator_students(inp).join(school_districts(inp), "school_id")
    counts = progress.progress_counts(students, ["district_id"])
    out = progress.suppress_small(counts).select("district_id", "n", "n_met", "rate_bp", "suppressed")
    return write_table(out, output_path(spark, data_dir, "district_indicator_2019"))


def student_detail(inp, year: int = REPORT_YEAR) -> DataFrame:
    """Every student with a `year` summative record: counted or the reason not."""
    recs = corrected_records(inp, years=(year - 1, year)) \
        .where((clean_code("test_type") == "SUMMATIVE") & F.col("student_id").isNotNull())
    reps = progress.representative_records(progress.summative_candidates(recs, inp.cut_scores))
    testers = recs.where(F.col("test_year") == year).groupBy("student_id").agg(
        F.max_by("school_id", "result_id").alias("_any_school"))
    cur = reps.where(F.col("test_year") == year).select(
        "student_id", F.col("school_id").alias("_chosen_school"), F.col("level").alias(f"level_{year}"),
        F.lit(True).alias("_has_cur"))
    prior = reps.where(F.col("test_year") == year - 1).select(
        "student_id", F.col("level").alias(f"level_{year - 1}"))
    out = testers.join(cur, "student_id", "left").join(prior, "student_id", "left")
    reason = (F.when(F.col("_has_cur").isNull(), F.lit("NO_VALID_2019"))
              .when(F.col(f"level_{year - 1}").isNull(), F.lit("NO_PRIOR")))
    counted = reason.isNull()
    return out.select(
        "student_id",
        F.when(F.col("_has_cur"), F.col("_chosen_school")).otherwise(F.col("_any_school")).alias("school_id"),
        f"level_{year - 1}", f"level_{year}", counted.alias("counted"),
        F.when(counted, progress.progress_met(f"level_{year}", f"level_{year - 1}")).alias("met"),
        reason.alias("reason"))


def indicator_student_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-level file behind the 2019 school indicator, with exclusion reasons."""
    inp = inputs(spark, data_dir)
    return write_table(student_detail(inp), output_path(spark, data_dir, "indicator_student_detail_2019"))


def exclusion_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school, 2019 testers counted and left out for each reason."""
    detail = student_detail(inputs(spark, data_dir))
    return (detail.withColumn("reason", F.coalesce("reason", F.lit("COUNTED")))
            .groupBy("school_id", "reason")
            .agg(F.countDistinct("student_id").alias("n_students")))


def apply_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score and validity of every result after the appeals and rescoring feed.

    Corrections are merged into the stored results by result_id. The table keeps
    the delivered values beside the deciding correction, so merging a feed again, or an
    older one later, gives the same rows. Corrections that match no result are
    written apart and can be merged once their results are in.
    """
    inp, path = inputs(spark, data_dir), output_path(spark, data_dir, "results_corrected")
    results = first_copy(inp.test_results.select("result_id", "score_status", "overall_ss", "overall_level", "loaded_at")) \
        .drop("loaded_at").withColumn("decider", F.lit(None).cast(DECIDER))
    merge_batch(results, path, 0, lambda _, rows: rows, results.schema)   # starts anew
    table = merge_batch(inp.score_corrections, path, 1, merge_corrections, results.schema)
    write_table(unmatched_corrections(inp.score_corrections, table), output_path(spark, data_dir, "unmatched_corrections"))
    return corrected_view(table).select("result_id", "score_status", "overall_ss", "overall_level",
                                        "corrected", "last_correction_id")


def results_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_CUTOFF) -> DataFrame:
    """The clean results as they stood at `as_of`: arrived rows and corrections only."""
    inp = inputs(spark, data_dir)
    results = inp.test_results.where(F.col("loaded_at") <= F.lit(as_of))
    corrections = inp.score_corrections.where(F.col("corrected_at") <= F.lit(as_of))
    cols = ["result_id", "student_id", "test_year", "score_status", "overall_ss", "overall_level", "loaded_at"]
    out = apply_corrections(first_copy(results.select(*cols)), corrections)
    return out.select("result_id", "student_id", "test_year",
                      clean_code("score_status").alias("score_status"),
                      "overall_ss", "overall_level", "loaded_at")


def late_data_impact(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_CUTOFF) -> DataFrame:
    """Schools whose published 2019 result differs between data on hand at the cutoff and all data."""
    inp = inputs(spark, data_dir)
    cut = school_indicator(inp, as_of=as_of).select(
        "school_id", F.col("n").alias("n_cutoff"), F.col("n_met").alias("_met_cutoff"),
        F.col("rate_bp").alias("rate_cutoff"), F.col("suppressed").alias("suppressed_cutoff"),
        F.lit(True).alias("_in_cutoff"))
    fin = school_indicator(inp).select(
        "school_id", F.col("n").alias("n_final"), F.col("n_met").alias("_met_final"),
        F.col("rate_bp").alias("rate_final"), F.col("suppressed").alias("suppressed_final"),
        F.lit(True).alias("_in_final"))
    both = cut.join(fin, "school_id", "full")
    differs = ~(F.col("n_cutoff").eqNullSafe(F.col("n_final"))
                & F.col("_met_cutoff").eqNullSafe(F.col("_met_final"))
                & F.col("rate_cutoff").eqNullSafe(F.col("rate_final"))
                & F.col("suppressed_cutoff").eqNullSafe(F.col("suppressed_final")))
    return both.where(differs).select(
        "school_id", "n_cutoff", "rate_cutoff", "suppressed_cutoff",
        "n_final", "rate_final", "suppressed_final")

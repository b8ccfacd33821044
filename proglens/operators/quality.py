"""Validation rules of the result loader, shared by loading and quarantine reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code, parse_grade

# Test types the vendor may deliver.
TEST_TYPES = ("SUMMATIVE", "ALTERNATE", "INITIAL")
# Quarantine reasons in the order they are checked; a bad row gets the first that fails.
REASONS = ("NO_STUDENT", "NO_SCHOOL", "BAD_GRADE", "BAD_TYPE", "BAD_SCORE")


def score_spans(cuts: DataFrame) -> DataFrame:
    """Per year and grade the valid summative span: level-1 min_ss to level-4 max_ss."""
    spans = cuts.groupBy("test_year", "grade").agg(
        F.min(F.when(F.col("level") == 1, F.col("min_ss"))).alias("_span_lo"),
        F.max(F.when(F.col("level") == 4, F.col("max_ss"))).alias("_span_hi"))
    return spans.select(F.col("test_year").alias("_span_year"), F.col("grade").alias("_span_grade"),
                        "_span_lo", "_span_hi")


def standardize_and_validate(results: DataFrame, cuts: DataFrame) -> DataFrame:
    """Standardize codes and grade, and add `reason` (null for a good row)."""
    std = (results.withColumn("grade", parse_grade("grade"))
           .withColumn("test_type", clean_code("test_type"))
           .withColumn("score_status", clean_code("score_status")))
    spans = score_spans(cuts)
    joined = std.join(spans, (F.col("test_year") == F.col("_span_year"))
                      & (F.col("grade") == F.col("_span_grade")), "left")
    in_span = F.coalesce(F.col("overall_ss").between(F.col("_span_lo"), F.col("_span_hi")), F.lit(False))
    bad_score = (F.col("score_status") == "SCORED") & (
        F.col("overall_ss").isNull() | ((F.col("test_type") == "SUMMATIVE") & ~in_span))
    reason = (F.when(F.col("student_id").isNull(), F.lit("NO_STUDENT"))
              .when(F.col("school_id").isNull(), F.lit("NO_SCHOOL"))
              .when(F.col("grade").isNull(), F.lit("BAD_GRADE"))
              .when(~F.coalesce(F.col("test_type").isin(*TEST_TYPES), F.lit(False)), F.lit("BAD_TYPE"))
              .when(bad_score, F.lit("BAD_SCORE")))
    return joined.withColumn("reason", reason).drop("_span_year", "_span_grade", "_span_lo", "_span_hi")

"""Loading raw deliveries into clean tables, with rejected rows kept apart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.functions.codes import ENROLLMENT_KINDERGARTEN, clean_code, collapse_spaces, parse_grade
from proglens.operators.dedup import first_copy
from proglens.operators.quality import standardize_and_validate
from proglens.plans.common import inputs, output_path
from proglens.sources.schemas import TEST_RESULTS
from proglens.sources.store import write_table

CLEAN_RESULT_COLUMNS = [f.name for f in TEST_RESULTS.fields]
# A school counts as open in 2019 when it opened by this day ...
OPEN_BY = dt.date(2018, 8, 15)
# ... and did not close before the end of the school year.
YEAR_END = dt.date(2019, 6, 30)


def clean_results(results: DataFrame, cuts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): good rows one per result_id (first arrival), bad rows with reasons."""
    checked = standardize_and_validate(results, cuts)
    good = first_copy(checked.where(F.col("reason").isNull()).select(*CLEAN_RESULT_COLUMNS))
    bad = checked.where(F.col("reason").isNotNull())
    return good.select(*CLEAN_RESULT_COLUMNS), bad


def load_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean results table partitioned by test_year; quarantined rows written with their reason."""
    inp = inputs(spark, data_dir)
    clean, bad = clean_results(inp.test_results, inp.cut_scores)
    write_table(bad, output_path(spark, data_dir, "results_quarantine"), ["test_year"])
    table = write_table(clean, output_path(spark, data_dir, "results_clean"), ["test_year"])
    return table.select(*CLEAN_RESULT_COLUMNS)


def clean_enrollments(enrollments: DataFrame) -> tuple[DataFrame, DataFrame]:
    std = (enrollments.withColumn("el_status", clean_code("el_status"))
           .withColumn("grade", parse_grade("grade", ENROLLMENT_KINDERGARTEN)))
    ok = F.col("entry_date").isNotNull() & (F.col("exit_date").isNull()
                                            | (F.col("exit_date") >= F.col("entry_date")))
    cols = ["enrollment_id", "student_id", "school_id", "school_year", "grade", "entry_date",
            "exit_date", "el_status", "reported_at"]
    good = std.where(ok).select(*cols).dropDuplicates(["enrollment_id"])
    return good, std.where(~ok)


def load_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean enrollment table partitioned by school_year; impossible spells written apart."""
    good, rejected = clean_enrollments(inputs(spark, data_dir).enrollments)
    write_table(rejected, output_path(spark, data_dir, "enrollments_rejected"))
    table = write_table(good, output_path(spark, data_dir, "enrollments_clean"), ["school_year"])
    return table.select("enrollment_id", "student_id", "school_id", "school_year", "grade", "entry_date",
                        "exit_date", "el_status", "reported_at")


def load_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """School dimension with tidy names and the 2019 open flag."""
    schools = inputs(spark, data_dir).schools.dropDuplicates(["school_id"])
    open_2019 = (F.col("open_date") <= F.lit(OPEN_BY)) & (
        F.col("close_date").isNull() | (F.col("close_date") > F.lit(YEAR_END)))
    dim = schools.select("school_id", "district_id", collapse_spaces("school_name").alias("school_name"),
                         collapse_spaces("district_name").alias("district_name"), "school_type", "is_charter",
                         "open_date", "close_date", F.coalesce(open_2019, F.lit(False)).alias("open_2019"))
    return write_table(dim, output_path(spark, data_dir, "school_dim"))

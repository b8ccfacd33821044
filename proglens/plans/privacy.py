"""Protecting students: counts published with noise, and erasure of deleted students."""

from __future__ import annotations

import uuid
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.operators import erasure, noise
from proglens.operators.levels import TOP_LEVEL
from proglens.plans.common import REPORT_YEAR, inputs, output_path, representative, school_districts
from proglens.sources.store import write_table
from proglens.streaming.sinks import read_batches, write_batch

_SPENT = "release string, test_year int, budget double"


def level_counts(inp, year: int) -> DataFrame:
    """True counts of students for every school of the directory and every level, also where there are none."""
    counts = representative(inp).where(F.col("test_year") == year).groupBy("school_id", "level").count()
    return school_districts(inp).withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(TOP_LEVEL)))) \
        .join(counts, ["school_id", "level"], "left").fillna(0, ["count"])


def budget_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row per noisy release of these inputs, with its privacy budget. Budgets of releases add up."""
    return read_batches(spark, output_path(spark, data_dir, "privacy_budget"), _SPENT)


def private_level_counts(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, budget: Fraction = Fraction(1),
                         limit: float | None = None) -> DataFrame:
    """Students per level in every school, district and the state, with noise instead of suppression.

    Whatever happens to the records of one student, no release becomes more than
    exp(`budget`) times as likely. Counts are whole, may be negative, and add up
    from schools to districts to the state. With a budget of 1 they are off by
    about 5 on average, however large the unit.

    Every call is a new release with new noise. It is entered in `budget_spent`
    before it is stored, and refused if the sum would exceed `limit`.
    """
    if limit is not None and (budget_spent(spark, data_dir).agg(F.sum("budget")).first()[0] or 0) + budget > limit:
        raise ValueError(f"this release would exceed the privacy budget of {limit}")
    path = ["district_id", "school_id"]
    measured = noise.measure_tiers(level_counts(inputs(spark, data_dir), year), "level", path, "count", Fraction(budget))
    release = uuid.uuid4()
    entry = spark.range(1, numPartitions=1).select(
        F.lit(release.hex).alias("release"), F.lit(year).alias("test_year"), F.lit(float(budget)).alias("budget"))
    write_batch(entry, output_path(spark, data_dir, "privacy_budget"), release.int % 2**62)
    scope = F.get(F.array(*map(F.lit, ("STATE", "DISTRICT", "SCHOOL"))), F.col("depth"))
    return write_table(noise.reconcile(measured, "level", path).select(scope.alias("scope"), *path, "level", "n"),
                       output_path(spark, data_dir, f"private_level_counts/{release.hex}"))


def erase_deleted_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five student tables without deleted students, and list per student and table how many rows went.

    `erasure.current_tables` reads the tables from the output folder `erased`.
    """
    inp = inputs(spark, data_dir)
    return erasure.erase({name: getattr(inp, name) for name in erasure.TABLES}, output_path(spark, data_dir, "erased")).proof

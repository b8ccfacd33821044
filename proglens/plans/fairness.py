"""Comparisons that hold up when students, tests and chance differ: school effects, linked scores, unusual gains."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from proglens.operators.effects import crossed_effects
from proglens.operators.progress import pair_prior_year
from proglens.operators.stats import value_counts
from proglens.plans.common import inputs, representative

# How strongly the effects of students and schools are drawn towards 0, in records.
STUDENT_PULL, SCHOOL_PULL = 0.75, 20.0
# Gains a group needs to be judged, and the share of flags that may be false alarms.
LEAST_GAINS, FALSE_ALARMS = 10, 0.05


def school_effects(spark: SparkSession, data_dir: str, student_pull: float = STUDENT_PULL, school_pull: float = SCHOOL_PULL) -> DataFrame:
    """What each school adds to proficiency scores, apart from which students it has.

    Scores count by their distance from the mean of their year and grade, so harder tests
    don't matter. Students who change schools tell schools and students apart.
    """
    reps = representative(inputs(spark, data_dir)).where(F.col("school_id").isNotNull()).select("student_id", "school_id", "test_year", "grade", "overall_ss")
    means = reps.groupBy("test_year", "grade").agg(F.avg("overall_ss").alias("_mean"))
    scores = reps.join(means, ["test_year", "grade"]).select("student_id", "school_id", (F.col("overall_ss") - F.col("_mean")).alias("y"))
    return crossed_effects(scores, "student_id", "school_id", "y", student_pull, school_pull) \
        .withColumnsRenamed({"n_members": "n_students", "mean_value": "mean_y"})


def score_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scale score of a year and grade as the score of the same standing in the next year's test.

    A score stands above all lower ones and half of its equals. The linked score has that
    standing a year later, between two whole scores if need be. Works on counts per distinct
    score, and compares shares exactly, as whole numbers.
    """
    reps = representative(inputs(spark, data_dir)).select("test_year", "grade", "overall_ss")
    counts = value_counts(reps, ["test_year", "grade"], "overall_ss")
    totals = counts.select("test_year", "grade", "_n").distinct()
    later = totals.select((F.col("test_year") - 1).alias("test_year"), "grade", F.col("_n").alias("_other"))
    earlier = totals.select((F.col("test_year") + 1).alias("test_year"), "grade", F.col("_n").alias("_other"))
    # A standing of rank / (2 * all) becomes the whole number rank * later, and a share below a later score 2 * all * scores.
    whole = lambda c: c.cast("decimal(19,0)")
    source = counts.join(later, ["test_year", "grade"]).select(
        F.col("test_year").alias("from_year"), "grade", F.col("overall_ss").alias("from_ss"), F.col("_k").alias("n"),
        (whole(2 * F.col("_below") + F.col("_k")) * whole(F.col("_other"))).alias("_at"), F.lit(None).alias("_later"))
    end, width = (2 * whole(F.col("_other")) * whole(c) for c in (F.col("_below") + F.col("_k"), F.col("_k")))
    target = counts.join(earlier, ["test_year", "grade"]).select(
        (F.col("test_year") - 1).alias("from_year"), "grade", F.lit(None).alias("from_ss"), F.lit(None).alias("n"),
        end.alias("_at"), F.struct(F.col("overall_ss").alias("u"), end.alias("end"), width.alias("width")).alias("_later"))
    # The lowest later score that reaches the standing is the next one in the order of both.
    following = Window.partitionBy("from_year", "grade").orderBy("_at", F.col("_later").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    linked = source.unionByName(target).withColumn("_next", F.first("_later", ignorenulls=True).over(following)).where("from_ss IS NOT NULL")
    over = 1 - (F.col("_next.end") - F.col("_at")).cast("double") / F.col("_next.width").cast("double")
    return linked.select("from_year", "grade", "from_ss", "n", (F.col("_next.u") - 0.5 + over).alias("linked_ss"))


@F.pandas_udf(DoubleType())
def upper_tail(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value is z or higher, exact far out too."""
    return z.map(lambda v: math.erfc(v / math.sqrt(2)) / 2)


def unusual_score_gains(spark: SparkSession, data_dir: str, least: int = LEAST_GAINS, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """School grades whose mean score gain is too large for chance, to be reviewed for irregular testing.

    Groups of at least `least` gains are compared with all gains of the same year and grade.
    Of each year's flags, no more than the share `false_alarms` is expected to be wrong
    (Benjamini-Hochberg). Low gains are never flagged.
    """
    pairs = pair_prior_year(representative(inputs(spark, data_dir)), carry=("overall_ss",)).where(F.col("prior_overall_ss").isNotNull()) \
        .withColumn("gain", F.col("overall_ss") - F.col("prior_overall_ss"))
    peers = pairs.groupBy("test_year", "grade").agg(F.avg("gain").alias("_m"), F.stddev_pop("gain").alias("_s"))
    groups = pairs.where(F.col("school_id").isNotNull()).groupBy("test_year", "school_id", "grade") \
        .agg(F.count(F.lit(1)).alias("n"), F.avg("gain").alias("mean_gain")).where(F.col("n") >= least)
    z = (F.col("mean_gain") - F.col("_m")) / (F.col("_s") / F.sqrt("n"))
    tested = groups.join(peers, ["test_year", "grade"]).where(F.col("_s") > 0).withColumn("z", z).withColumn("p_value", upper_tail("z"))
    # Ranks per year over distinct probabilities of schools and grades, never over students.
    counts = value_counts(tested, ["test_year"], "p_value")
    passed = F.col("p_value") <= false_alarms * (F.col("_below") + F.col("_k")) / F.col("_n")
    limit = counts.groupBy("test_year").agg(F.max(F.when(passed, F.col("p_value"))).alias("_limit"))
    return tested.join(limit, "test_year").select("test_year", "school_id", "grade", "n", "mean_gain", "z", "p_value",
                                                  F.coalesce(F.col("p_value") <= F.col("_limit"), F.lit(False)).alias("flagged"))

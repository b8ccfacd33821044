"""The progress measure: representative records, prior-year pairs, flags, rates.

The chain is

    summative_candidates -> representative_records -> pair_prior_year
        -> flag_progress -> progress_counts / rollup_rates -> suppress_small

Every step is a built-in DataFrame operation. The pick per student and year
is a hash aggregation, the pairing is a window partitioned by student (groups
are a handful of years), and rates are recomputed from counts at every level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code, parse_grade, rate_bp
from proglens.operators.dedup import first_copy, pick_max
from proglens.operators.levels import TOP_LEVEL, with_level

# Cells with fewer students than this are not published.
MIN_N = 10

# Columns of a result record the progress measure reads.
SCORE_COLUMNS = [
    "result_id", "student_id", "school_id", "test_year", "grade", "test_type", "score_status",
    "completed_at", "listening_ss", "speaking_ss", "reading_ss", "writing_ss", "overall_ss",
    "overall_level", "loaded_at",
]

RECORD_COLUMNS = [
    "result_id", "school_id", "grade", "completed_at", "overall_ss", "level",
    "listening_ss", "speaking_ss", "reading_ss", "writing_ss",
]


def summative_candidates(results: DataFrame, cuts: DataFrame,
                         require_school: bool = False) -> DataFrame:
    """Valid scored summative records with their proficiency level.

    Keeps SUMMATIVE records with status SCORED (codes trimmed, any case), a
    student id, a grade 0-12 and an overall score inside a cut band of its
    year and grade. `grade` becomes the parsed integer. Copies of a result all
    stay; `representative_records` picks among them.
    """
    cond = ((clean_code("test_type") == "SUMMATIVE") & (clean_code("score_status") == "SCORED")
            & F.col("student_id").isNotNull() & F.col("overall_ss").isNotNull())
    if require_school:
        cond = cond & F.col("school_id").isNotNull()
    candidates = results.where(cond).withColumn("grade", parse_grade("grade")) \
        .where(F.col("grade").isNotNull())
    return with_level(candidates, cuts, how="inner")


def score_records(results: DataFrame) -> DataFrame:
    """One row per result_id (its first-arrived copy), narrowed to the score columns."""
    return first_copy(results.select(*SCORE_COLUMNS))


def representative_records(candidates: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """One record per student and year: latest completed_at (nulls last), then highest result_id.

    Of several copies of that result, the first to arrive counts. Candidates are hash-partitioned by student first: the
    pick (keyed by student and year) and any later per-student window reuse
    that one exchange. Retests are rare, so a map-side partial pick before a
    (student, year) exchange would save almost nothing.
    """
    arrived = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    order = [F.col("completed_at").isNotNull(), F.col("completed_at"), F.col("result_id"), -arrived]
    cols = [c for c in columns if c in candidates.columns]
    return pick_max(candidates.repartition("student_id"), ["student_id", "test_year"], order, cols)


def pair_prior_year(records: DataFrame, entity="student_id", period="test_year",
                    carry: Sequence[str] = ("level", "school_id")) -> DataFrame:
    """Add prior_<col> for each `carry` column from exactly the previous period.

    A gap (the previous record is two or more periods back) gives nulls.
    The window is partitioned by entity, so each task holds whole students.
    """
    w = Window.partitionBy(entity).orderBy(period)
    adjacent = F.lag(period).over(w) == F.col(period) - 1
    out = records
    for c in carry:
        out = out.withColumn(f"prior_{c}", F.when(adjacent, F.lag(c).over(w)))
    return out


def progress_met(level="level", prior_level="prior_level", top_level: int = TOP_LEVEL) -> Column:
    """True when the level rose or is the top level; null when either level is unknown."""
    lv, prior = F.col(level), F.col(prior_level)
    return F.when(lv.isNull() | prior.isNull(), F.lit(None).cast("boolean")) \
        .otherwise((lv > prior) | (lv == F.lit(top_level)))


def flag_progress(pairs: DataFrame, top_level: int = TOP_LEVEL) -> DataFrame:
    return pairs.withColumn("met", progress_met(top_level=top_level))


def progress_counts(flags: DataFrame, by: Sequence[str]) -> DataFrame:
    """n, n_met and rate_bp per group over rows with a known flag."""
    return (flags.where(F.col("met").isNotNull())
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("met")).alias("n_met"))
            .withColumn("rate_bp", rate_bp("n_met", "n")))


def suppress_small(rates: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Null out n, n_met and rate_bp of cells with n < min_n and flag them."""
    small = F.col("n") < F.lit(min_n)
    return (rates.withColumn("suppressed", small)
            .withColumn("n_met", F.when(~small, F.col("n_met")))
            .withColumn("rate_bp", F.when(~small, F.col("rate_bp")))
            .withColumn("n", F.when(~small, F.col("n"))))


def rollup_rates(flags: DataFrame, period="test_year", top="district_id",
                 unit="school_id", subgroup="ethnicity") -> DataFrame:
    """Rates at state, `top` and `unit` level, each overall and by `subgroup`.

    One Expand plus one aggregation computes all six grouping sets. Rates are
    recomputed from counts in every set, never averaged from children.
    """
    sets = [[period], [period, top], [period, top, unit],
            [period, subgroup], [period, top, subgroup], [period, top, unit, subgroup]]
    agg = (flags.where(F.col("met").isNotNull())
           .groupingSets(sets, period, top, unit, subgroup)
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("met")).alias("n_met"),
                F.grouping(top).alias("_g_top"), F.grouping(unit).alias("_g_unit"),
                F.grouping(subgroup).alias("_g_sub")))
    scope = (F.when(F.col("_g_unit") == 0, F.lit("SCHOOL"))
             .when(F.col("_g_top") == 0, F.lit("DISTRICT")).otherwise(F.lit("STATE")))
    return agg.select(
        period, scope.alias("scope"), (F.col("_g_sub") == 0).alias("by_ethnicity"),
        top, unit, subgroup, "n", "n_met", rate_bp("n_met", "n").alias("rate_bp"))


def transitions(pairs: DataFrame) -> DataFrame:
    """Students per year, prior level and level, where both levels are known."""
    return (pairs.where(F.col("level").isNotNull() & F.col("prior_level").isNotNull())
            .groupBy("test_year", "prior_level", "level")
            .agg(F.count(F.lit(1)).alias("n_students")))

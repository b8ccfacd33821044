"""Reports built on the published rates: rankings, changes, gaps and spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proglens.functions.codes import rate_bp
from proglens.operators import progress
from proglens.plans.common import REPORT_YEAR, flags, inputs, school_districts, student_attributes
from proglens.plans.indicator import school_indicator

# Schools listed per district in the top-schools report.
TOP_K = 5


def _published(inp) -> DataFrame:
    return school_indicator(inp).where(~F.col("suppressed"))


def _rank_in_district(published: DataFrame) -> DataFrame:
    # One window partition per district: a district's schools, never the state.
    w = Window.partitionBy("district_id").orderBy(F.col("rate_bp").desc())
    return published.withColumn("rank_in_district", F.rank().over(w))


def rank_schools_in_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published schools ranked within their district by 2019 rate; ties share a rank."""
    ranked = _rank_in_district(_published(inputs(spark, data_dir)))
    return ranked.select("district_id", "school_id", "rate_bp", "rank_in_district")


def top_schools_by_progress(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k highest-rate published schools per district, keeping ties at the boundary."""
    ranked = _rank_in_district(_published(inputs(spark, data_dir)))
    return ranked.where(F.col("rank_in_district") <= k).select(
        "district_id", "school_id", "n", "rate_bp", "rank_in_district")


def statewide_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published school's 2019 rate on a 0-1 statewide percentile scale.

    Ranks come from counts per distinct rate (at most 10,001 values), so no
    window ever spans all schools.
    """
    published = _published(inputs(spark, data_dir)).select("school_id", "rate_bp")
    per_rate = published.groupBy("rate_bp").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.orderBy("rate_bp").rowsBetween(Window.unboundedPreceding, -1)
    lower = per_rate.select("rate_bp", F.coalesce(F.sum("_k").over(w), F.lit(0)).alias("_lower"),
                            F.sum("_k").over(Window.partitionBy(F.lit(1))).alias("_total"))
    pct = F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(
        F.col("_lower").cast("double") / (F.col("_total") - 1))
    return published.join(F.broadcast(lower), "rate_bp").select("school_id", "rate_bp", pct.alias("pct_rank"))


def year_over_year_rate_change(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Each school's rate in `year` next to `year - 1`, both from counts, unsuppressed."""
    f = flags(inputs(spark, data_dir)).where(
        F.col("test_year").isin(year - 1, year) & F.col("school_id").isNotNull())
    counts = progress.progress_counts(f, ["school_id", "test_year"])
    prev, cur = year - 1, year
    wide = counts.groupBy("school_id").agg(
        F.max(F.when(F.col("test_year") == prev, F.col("n"))).alias(f"n_{prev}"),
        F.max(F.when(F.col("test_year") == prev, F.col("rate_bp"))).alias(f"rate_{prev}"),
        F.max(F.when(F.col("test_year") == cur, F.col("n"))).alias(f"n_{cur}"),
        F.max(F.when(F.col("test_year") == cur, F.col("rate_bp"))).alias(f"rate_{cur}"))
    return wide.select(
        "school_id", f"n_{prev}", f"rate_{prev}", f"n_{cur}", f"rate_{cur}",
        (F.col(f"rate_{cur}") - F.col(f"rate_{prev}")).alias("change_bp"),
        F.coalesce((F.col(f"n_{prev}") >= progress.MIN_N) & (F.col(f"n_{cur}") >= progress.MIN_N),
                   F.lit(False)).alias("both_published"))


def subgroup_gap_report(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Per school, the `year` progress-rate gap between students with and without disabilities."""
    inp = inputs(spark, data_dir)
    f = flags(inp).where((F.col("test_year") == year) & F.col("met").isNotNull()
                         & F.col("school_id").isNotNull())
    sped = student_attributes(inp, ["sped"]).select("student_id", "sped").where(F.col("sped").isNotNull())
    rows = f.join(sped, "student_id")
    agg = rows.groupBy("school_id").agg(
        F.count_if(F.col("sped")).alias("n_sped"),
        F.count_if(F.col("sped") & F.col("met")).alias("_met_sped"),
        F.count_if(~F.col("sped")).alias("n_other"),
        F.count_if(~F.col("sped") & F.col("met")).alias("_met_other"))
    out = agg.select("school_id", "n_sped", rate_bp("_met_sped", "n_sped").alias("rate_sped"),
                     "n_other", rate_bp("_met_other", "n_other").alias("rate_other"))
    return out.withColumn("gap_bp", F.col("rate_other") - F.col("rate_sped"))


def subgroup_rollup_by_program(spark: SparkSession, data_dir: str,
                               min_n: int = progress.MIN_N) -> DataFrame:
    """Progress rates by disability and by economic status at state, district and school level, suppressed.

    Per year, every matched student counts once in each breakdown, by the
    status of their latest student record (unknown status is its own group).
    One Expand and one aggregation compute the six grouping sets; rates come
    from counts in every set. Cells under `min_n` students are hidden and
    flagged. Output: test_year, scope (STATE, DISTRICT, SCHOOL), program
    (DISABILITY, ECON_DISADV), in_program, district_id, school_id, n, n_met,
    rate_bp, suppressed.
    """
    inp = inputs(spark, data_dir)
    status = student_attributes(inp, ["sped", "econ_disadv"]).select("student_id", "sped", "econ_disadv")
    rows = flags(inp).where(F.col("met").isNotNull()) \
        .join(school_districts(inp), "school_id", "left").join(status, "student_id", "left")
    keys = ("test_year", "district_id", "school_id")
    sets = [list(keys[:i]) + [program] for program in ("sped", "econ_disadv") for i in (1, 2, 3)]
    agg = rows.groupingSets(sets, *keys, "sped", "econ_disadv").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("met")).alias("n_met"),
        F.grouping("district_id").alias("_g_district"), F.grouping("school_id").alias("_g_school"),
        F.grouping("sped").alias("_g_sped"))
    scope = (F.when(F.col("_g_school") == 0, F.lit("SCHOOL"))
             .when(F.col("_g_district") == 0, F.lit("DISTRICT")).otherwise(F.lit("STATE")))
    by_sped = F.col("_g_sped") == 0
    rates = agg.select(
        "test_year", scope.alias("scope"),
        F.when(by_sped, F.lit("DISABILITY")).otherwise(F.lit("ECON_DISADV")).alias("program"),
        F.when(by_sped, F.col("sped")).otherwise(F.col("econ_disadv")).alias("in_program"),
        "district_id", "school_id", "n", "n_met", rate_bp("n_met", "n").alias("rate_bp"))
    return progress.suppress_small(rates, min_n)


def grade_span(grade) -> "F.Column":
    g = F.col(grade) if isinstance(grade, str) else grade
    return (F.when(g.between(0, 5), F.lit("K-5")).when(g.between(6, 8), F.lit("6-8"))
            .when(g.between(9, 12), F.lit("9-12")))


def grade_span_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statewide progress rate per year and grade span of the current-year record."""
    f = flags(inputs(spark, data_dir)).withColumn("span", grade_span("grade"))
    return progress.progress_counts(f, ["test_year", "span"]).select(
        "test_year", "span", "n", "n_met", "rate_bp")

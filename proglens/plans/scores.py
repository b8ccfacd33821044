"""Scale-score statistics: percentiles, school means and trends, growth and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proglens.operators.stats import midrank_percentile, nearest_rank_percentiles
from proglens.plans.common import REPORT_YEAR, inputs, prior_pairs, representative, school_districts

DOMAINS = ["listening", "speaking", "reading", "writing"]


def score_percentiles_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank quartiles and extremes of representative scores per year and grade."""
    reps = representative(inputs(spark, data_dir))
    keys = ["test_year", "grade"]
    basic = reps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("overall_ss").alias("min_ss"),
        F.max("overall_ss").alias("max_ss"), F.avg("overall_ss").alias("mean_ss"))
    pcts = nearest_rank_percentiles(reps, keys, "overall_ss", {"p25": 25, "p50": 50, "p75": 75})
    return basic.join(pcts, keys).select(*keys, "n", "min_ss", "p25", "p50", "p75", "max_ss", "mean_ss")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per year and grade from a mergeable sketch."""
    reps = representative(inputs(spark, data_dir))
    q = F.percentile_approx("overall_ss", [0.5, 0.9], 10000)
    return reps.groupBy("test_year", "grade").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "test_year", "grade", "n", F.col("_q")[0].alias("p50_est"), F.col("_q")[1].alias("p90_est"))


def _school_years(inp) -> DataFrame:
    reps = representative(inp).where(F.col("school_id").isNotNull())
    return reps.groupBy("school_id", "test_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall_ss").alias("_sum"))


def rolling_school_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and year the mean score and the pooled mean over that year and the two before."""
    sy = _school_years(inputs(spark, data_dir))
    w = Window.partitionBy("school_id").orderBy("test_year").rangeBetween(-2, 0)
    return sy.select("school_id", "test_year", "n",
                     (F.col("_sum") / F.col("n")).alias("mean_ss"),
                     (F.sum("_sum").over(w) / F.sum("n").over(w)).alias("mean_3yr"))


def school_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each school's yearly mean score on the year."""
    sy = _school_years(inputs(spark, data_dir)).withColumn("_mean", F.col("_sum") / F.col("n"))
    agg = sy.groupBy("school_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.covar_pop(F.col("test_year").cast("double"), "_mean").alias("_cov"),
        F.var_pop(F.col("test_year").cast("double")).alias("_var"))
    return agg.where(F.col("n_years") >= 2).select(
        "school_id", "n_years", (F.col("_cov") / F.col("_var")).alias("slope"))


def peer_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's score ranked among peers of the same year, grade and starting level."""
    pairs = prior_pairs(inputs(spark, data_dir)).where(F.col("prior_level").isNotNull())
    ranked = midrank_percentile(pairs, ["test_year", "grade", "prior_level"], "overall_ss")
    return ranked.select("student_id", "test_year", "grade", "prior_level", "n_peers", "peer_pct")


def _year_pairs(inp, year: int) -> DataFrame:
    reps = representative(inp).where(F.col("test_year").isin(year - 1, year))
    cur = reps.where(F.col("test_year") == year).select(
        "student_id", "school_id", "grade", F.col("overall_ss").cast("double").alias("y"))
    prior = reps.where(F.col("test_year") == year - 1).select(
        "student_id", F.col("overall_ss").cast("double").alias("x"))
    return cur.join(prior, "student_id")


def school_value_added(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Mean residual per school of a statewide fit y = a_grade + b * x (current on prior score)."""
    pairs = _year_pairs(inputs(spark, data_dir), year)
    # Per-grade means are a table of at most 13 rows.
    means = pairs.groupBy("grade").agg(F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    centered = pairs.join(F.broadcast(means), "grade").select(
        "school_id", (F.col("x") - F.col("_mx")).alias("_dx"), (F.col("y") - F.col("_my")).alias("_dy"))
    sums = centered.agg(F.sum(F.col("_dx") * F.col("_dy")).alias("sxy"),
                        F.sum(F.col("_dx") * F.col("_dx")).alias("sxx")).first()
    slope = (sums["sxy"] / sums["sxx"]) if sums["sxx"] else 0.0
    resid = centered.withColumn("_r", F.col("_dy") - F.lit(slope) * F.col("_dx"))
    return resid.groupBy("school_id").agg(F.count(F.lit(1)).alias("n"), F.avg("_r").alias("mean_residual"))


def score_outliers(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Year-to-year score changes more than z_limit standard deviations from their grade's mean."""
    pairs = prior_pairs(inputs(spark, data_dir)).where(F.col("prior_overall_ss").isNotNull())
    deltas = pairs.select("student_id", "test_year", "grade",
                          (F.col("overall_ss") - F.col("prior_overall_ss")).alias("delta"))
    stats = deltas.groupBy("test_year", "grade").agg(
        F.avg("delta").alias("_mean"), F.stddev_pop("delta").alias("_sd"))
    z = (F.col("delta") - F.col("_mean")) / F.col("_sd")
    return (deltas.join(F.broadcast(stats), ["test_year", "grade"])
            .where(F.col("_sd") > 0).withColumn("z", z)
            .where(F.abs(F.col("z")) > z_limit)
            .select("student_id", "test_year", "grade", "delta", "z"))


def domain_strength_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and year the mean of each language domain and the weakest domain."""
    reps = representative(inputs(spark, data_dir)).where(F.col("school_id").isNotNull())
    agg = reps.groupBy("school_id", "test_year").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"{d}_ss").alias(f"mean_{d}") for d in DOMAINS])
    # The smallest (mean, position) struct: lowest mean, ties to the first domain.
    candidates = F.array(*[F.struct(F.col(f"mean_{d}").alias("m"), F.lit(i).alias("i"),
                                    F.lit(d.upper()).alias("name")) for i, d in enumerate(DOMAINS)])
    weakest = F.array_min(F.filter(candidates, lambda s: s["m"].isNotNull()))["name"]
    return agg.select("school_id", "test_year", "n", *[f"mean_{d}" for d in DOMAINS],
                      weakest.alias("weakest"))


def level_distribution_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students by level across year, district and grade with every subtotal."""
    inp = inputs(spark, data_dir)
    reps = representative(inp).join(school_districts(inp), "school_id", "left")
    dims = ["district_id", "grade", "level"]
    sets = [["test_year"] + [d for j, d in enumerate(dims) if mask >> j & 1] for mask in range(8)]
    agg = reps.groupingSets(sets, "test_year", *dims).agg(
        F.count(F.lit(1)).alias("n_students"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    return agg.select("test_year", *dims,
                      (F.col("_g_district_id") == 0).alias("grouped_district"),
                      (F.col("_g_grade") == 0).alias("grouped_grade"),
                      (F.col("_g_level") == 0).alias("grouped_level"), "n_students")

"""Growth and accountability models: risk of no progress, growth percentiles,
on-track status, performance ratings and school profile clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proglens.operators import progress
from proglens.operators.dedup import pick_min
from proglens.operators.levels import TOP_LEVEL, cut_bands
from proglens.operators.quantile_regression import fit_quantiles
from proglens.operators.stats import midrank_percentile
from proglens.plans.common import REPORT_YEAR, flags, inputs, representative, student_attributes
from proglens.plans.indicator import school_indicator
from proglens.plans.networks import level_mix
from proglens.session import checkpoint_dir
from proglens.sources.store import cut_lineage

MODEL_SEED = 7
# Earlier years whose scores count for a growth percentile, and students needed to fit more than one of them.
HISTORY_YEARS, COHORT_ROWS = 3, 200
# Standardized scores at which the effect of last year's score may change.
GROWTH_BENDS = (-1.0, 0.0, 1.0)
# Quantiles that are fitted; percentiles between them are interpolated.
GROWTH_TAUS = (0.01, *(i / 20 for i in range(1, 20)), 0.99)
# Width of the prior-score bins that define peers in the schools' growth summary.
GROWTH_BIN = 10
# Years an English learner is given to reach the top level, by starting level.
YEARS_TO_PROFICIENCY = {1: 5, 2: 4, 3: 3, 4: 0}
# Status bands of a school's progress rate (basis points), lowest first.
STATUS_CUTS = [3500, 4500, 5500, 6500]
STATUS_NAMES = ["VERY_LOW", "LOW", "MEDIUM", "HIGH", "VERY_HIGH"]
# Change bands of the rate from the prior year (basis points).
CHANGE_CUTS = [-1500, -200, 200, 1500]
CHANGE_NAMES = ["DECLINED_SIGNIFICANTLY", "DECLINED", "MAINTAINED", "INCREASED", "INCREASED_SIGNIFICANTLY"]
RATING_NAMES = ["LOWEST", "LOW", "MIDDLE", "HIGH", "HIGHEST"]
PROFILE_CLUSTERS = 4


def _band_index(col, cuts):
    expr = F.lit(len(cuts))
    for i in range(len(cuts) - 1, -1, -1):
        expr = F.when(col < F.lit(cuts[i]), F.lit(i)).otherwise(expr)
    return F.when(col.isNotNull(), expr)


def _risk_rows(inp) -> DataFrame:
    """Matched student-years with features known before the year's test.

    `needed` is the scale-score gain from last year's score to the lowest
    score that would count as progress (next level up, or staying at the top)
    by last year's cut table: this year's may appear only with its results.
    """
    f = flags(inp).where(F.col("met").isNotNull())
    reps = representative(inp).select(
        "student_id", (F.col("test_year") + 1).alias("test_year"),
        *[F.col(f"{d}_ss").alias(f"prior_{d}") for d in ("listening", "speaking", "reading", "writing")])
    bands = cut_bands(inp.cut_scores).select(
        (F.col("test_year") + 1).alias("_y"), F.col("grade").alias("_g"), F.col("level").alias("_lv"),
        F.col("min_ss").alias("_target"))
    target_level = F.least(F.col("prior_level") + 1, F.lit(TOP_LEVEL))
    attrs = student_attributes(inp, ["sped", "econ_disadv", "us_entry_date"]).select(
        "student_id", "sped", "econ_disadv", "us_entry_date")
    rows = (f.join(reps, ["student_id", "test_year"], "left")
            .join(bands, (F.col("_y") == F.col("test_year")) & (F.col("_g") == F.col("grade"))
                  & (F.col("_lv") == target_level), "left")
            .join(attrs, "student_id", "left"))
    years_in_us = F.col("test_year") - F.year("us_entry_date")
    return rows.select(
        "student_id", "test_year", F.col("met").cast("double").alias("label"),
        F.col("prior_level").cast("double").alias("prior_level"),
        F.col("prior_overall_ss").cast("double").alias("prior_ss"),
        F.coalesce(F.col("_target") - F.col("prior_overall_ss"), F.lit(0)).cast("double").alias("needed"),
        *[F.coalesce(F.col(f"prior_{d}"), F.col("prior_overall_ss")).cast("double").alias(f"prior_{d}")
          for d in ("listening", "speaking", "reading", "writing")],
        F.col("grade").cast("double").alias("grade_num"),
        F.coalesce(F.col("sped").cast("double"), F.lit(0.0)).alias("sped"),
        F.coalesce(F.col("econ_disadv").cast("double"), F.lit(0.0)).alias("econ"),
        F.coalesce(years_in_us, F.lit(0)).cast("double").alias("years_in_us"),
        (F.col("prior_level") == TOP_LEVEL).cast("double").alias("at_top"))


RISK_FEATURES = ["needed", "prior_ss", "prior_level", "prior_listening", "prior_speaking", "prior_reading",
                 "prior_writing", "grade_num", "sped", "econ", "years_in_us", "at_top"]


def progress_risk_model(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Probability that each matched `year` student makes progress, learned from the two years before.

    Logistic regression (Spark ML, distributed training) on features known
    before the test: the gain still needed to reach the next cut of last
    year's table, the prior scores and level, grade, disability and
    economic status, and years in US schools.
    """
    checkpoint_dir(spark)
    # Checkpointed so the optimizer's passes read stored rows, not the join lineage.
    rows = cut_lineage(_risk_rows(inputs(spark, data_dir)))
    train = rows.where(F.col("test_year").isin(year - 2, year - 1))
    score = rows.where(F.col("test_year") == year)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]).fit(train)
    scored = model.transform(score)
    return scored.select("student_id", vector_to_array("probability")[1].alias("p_met"))


def growth_percentiles(inp) -> DataFrame:
    """Growth percentile of every matched student-year among students with nearly the same prior score.

    Peers share the year, grade and a GROWTH_BIN-point bin of the prior-year score; the
    percentile is the mid-rank of the current score among them. It needs no model, so the
    published school medians can be recomputed by hand.
    """
    pairs = flags(inp).where(F.col("prior_overall_ss").isNotNull()) \
        .withColumn("prior_bin", (F.floor(F.col("prior_overall_ss") / GROWTH_BIN) * GROWTH_BIN).cast("int"))
    ranked = midrank_percentile(pairs, ["test_year", "grade", "prior_bin"], "overall_ss")
    sgp = F.least(F.greatest(ranked["peer_pct"], F.lit(1)), F.lit(99))
    return ranked.select("student_id", "test_year", "school_id", "grade",
                         F.col("prior_overall_ss").alias("prior_ss"), "overall_ss", "n_peers",
                         sgp.cast("int").alias("sgp"))


def _score_histories(inp) -> DataFrame:
    """Every representative record with up to HISTORY_YEARS scores of the years right before it, all standardized.

    A score counts by its distance from the mean of its year and grade. `cohort` numbers the
    records that are fitted together: same year, grade and length of history. Where fewer
    than COHORT_ROWS share a longer history, only the last year's score is used.
    """
    reps = representative(inp).select("student_id", "test_year", "grade", "overall_ss")
    norms = reps.groupBy("test_year", "grade").agg(F.avg("overall_ss").alias("_mean"), F.stddev_pop("overall_ss").alias("_sd"))
    z = F.when(F.col("_sd") > 0, (F.col("overall_ss") - F.col("_mean")) / F.col("_sd")).otherwise(0.0)
    rows = reps.join(norms, ["test_year", "grade"]).withColumn("z", z)
    timeline = Window.partitionBy("student_id").orderBy("test_year")
    priors = F.array(*[F.when(F.lag("test_year", k).over(timeline) == F.col("test_year") - k, F.lag("z", k).over(timeline))
                       for k in range(1, HISTORY_YEARS + 1)])
    known = F.array_position(F.transform(F.array_append("_priors", None), lambda p: p.isNull()), True) - 1
    rows = rows.withColumn("_priors", priors).withColumn("prior_ss", F.lag("overall_ss").over(timeline)) \
        .withColumn("n_priors", known.cast("int")).where("n_priors > 0")
    crowd = rows.groupBy("test_year", "grade", "n_priors").agg((F.count(F.lit(1)) >= COHORT_ROWS).alias("_enough"))
    rows = rows.join(crowd, ["test_year", "grade", "n_priors"]).withColumn("n_priors", F.when(F.col("_enough"), F.col("n_priors")).otherwise(1))
    used = F.transform("_priors", lambda p, i: F.when(i < F.col("n_priors"), p).otherwise(0.0))
    # The line of last year's score bends at some points, so that students at both ends have fitting peers.
    bends = [F.greatest(F.lit(0.0), F.get(used, F.lit(0)) - bend) for bend in GROWTH_BENDS]
    features = F.concat(F.array(F.lit(1.0)), used, F.array(*bends))
    cohort = (F.col("test_year") * 100 + F.col("grade")) * 10 + F.col("n_priors")
    return rows.select("student_id", "test_year", "grade", "n_priors", "prior_ss", "overall_ss", "z", features.alias("x"), cohort.alias("cohort"))


def student_growth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth percentile (1-99) of each student's score among students with the same score history.

    The scores of up to HISTORY_YEARS years right before count. For every year, grade and
    length of history, quantile regression predicts GROWTH_TAUS of this year's score from
    the earlier ones; a student's percentile lies between the two
    predictions around their own score. n_peers students were fitted together. Students
    without a score in the year before have no growth and no row.
    """
    rows = cut_lineage(_score_histories(inputs(spark, data_dir)))
    found = fit_quantiles(rows, GROWTH_TAUS, target="z")
    lines = spark.createDataFrame([(c, b.tolist()) for c, b in found.items()], "cohort int, _lines array<array<double>>")
    sizes = rows.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_peers"))
    predicted = F.array_sort(F.transform("_lines", lambda line: F.aggregate(
        F.zip_with(line, "x", lambda b, x: b * x), F.lit(0.0), lambda a, v: a + v)))
    taus = F.array(*[F.lit(t) for t in (0.0, *GROWTH_TAUS, 1.0)])
    below = F.size(F.filter("_at", lambda q: q <= F.col("z")))
    low, high = F.get("_at", F.col("_below") - 1), F.get("_at", F.col("_below"))
    share = F.when(low.isNull() | high.isNull(), 0.5).otherwise((F.col("z") - low) / (high - low))
    tau = F.get(taus, F.col("_below")) + share * (F.get(taus, F.col("_below") + 1) - F.get(taus, F.col("_below")))
    # As many cohorts as years, grades and lengths of history, so both tables are small.
    return rows.join(F.broadcast(lines), "cohort").join(F.broadcast(sizes), "cohort") \
        .withColumn("_at", predicted).withColumn("_below", below).select(
            "student_id", "test_year", "grade", "n_priors", "prior_ss", "overall_ss", "n_peers",
            F.greatest(F.lit(1), F.least(F.lit(99), F.round(tau * 100))).cast("int").alias("sgp"))


def school_growth_summary(spark: SparkSession, data_dir: str, min_n: int = progress.MIN_N) -> DataFrame:
    """Median growth percentile per school and year, published next to the progress rate.

    The median interpolates between the two middle students when their number
    is even. Growth percentiles take at most 99 values, so the exact median
    aggregates (value -> count) maps that Spark combines map-side; the
    largest school never gathers its students in one task. Schools with fewer
    than `min_n` students with a growth percentile are suppressed.
    """
    sgp = growth_percentiles(inputs(spark, data_dir)).where(F.col("school_id").isNotNull())
    agg = sgp.groupBy("test_year", "school_id").agg(
        F.count(F.lit(1)).alias("n_students"), F.median("sgp").alias("_median"))
    small = F.col("n_students") < F.lit(min_n)
    return agg.select("test_year", "school_id", F.when(~small, F.col("n_students")).alias("n_students"),
                      F.when(~small, F.col("_median")).alias("median_sgp"), small.alias("suppressed"))


def time_to_proficiency_on_track(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Whether each `year` tester is on track to reach the top level within the target years.

    Start: the student's first representative record (year and level).
    Target: YEARS_TO_PROFICIENCY by starting level. The required level rises
    evenly from the starting level to the top level over the target years;
    a student is on track when this year's level is at or above it.
    """
    inp = inputs(spark, data_dir)
    reps = representative(inp)
    start = pick_min(reps, ["student_id"], [F.col("test_year")], ["test_year", "level"]).select(
        "student_id", F.col("test_year").alias("start_year"), F.col("level").alias("start_level"))
    cur = reps.where(F.col("test_year") == year).select("student_id", "school_id", F.col("level").alias("level"))
    target = F.create_map(*[x for lv, t in YEARS_TO_PROFICIENCY.items() for x in (F.lit(lv), F.lit(t))])
    rows = cur.join(start, "student_id").withColumn("target_years", target[F.col("start_level")])
    elapsed = F.lit(year) - F.col("start_year")
    required = F.when(F.col("target_years") == 0, F.lit(TOP_LEVEL)).otherwise(F.least(
        F.lit(TOP_LEVEL), F.col("start_level") + F.ceil(
            (F.lit(TOP_LEVEL) - F.col("start_level")) * elapsed / F.col("target_years")).cast("int")))
    attrs = student_attributes(inp, ["us_entry_date"]).select("student_id", "us_entry_date")
    return rows.join(attrs, "student_id", "left").select(
        "student_id", "school_id", "start_year", "start_level", "target_years",
        (F.col("start_year") + F.col("target_years")).alias("target_year"),
        elapsed.cast("int").alias("years_elapsed"), "level", required.cast("int").alias("required_level"),
        (F.col("level") >= required).alias("on_track"), "us_entry_date")


def school_performance_ratings(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Rating per school from status (this year's published rate) and change from last year.

    Status is the band of the rate; change is the band of the difference from
    the prior year's rate, both computed with corrections and suppression as
    published. The rating starts at the status band and moves one step down
    for a significant decline and one step up for a significant increase.
    Suppressed schools get no rating.
    """
    inp = inputs(spark, data_dir)
    cur = school_indicator(inp, year)
    prev = school_indicator(inp, year - 1).select(
        "school_id", F.col("rate_bp").alias("prior_rate_bp"), F.col("suppressed").alias("_prev_sup"))
    rows = cur.join(prev, "school_id", "left")
    change = F.when(~F.coalesce(F.col("_prev_sup"), F.lit(True)), F.col("rate_bp") - F.col("prior_rate_bp"))
    status_i = _band_index(F.col("rate_bp"), STATUS_CUTS)
    change_i = _band_index(change, CHANGE_CUTS)
    step = F.when(change_i == 0, F.lit(-1)).when(change_i == len(CHANGE_CUTS), F.lit(1)).otherwise(F.lit(0))
    rating_i = F.least(F.greatest(status_i + step, F.lit(0)), F.lit(len(RATING_NAMES) - 1))
    def names(labels, i):
        return F.when(i.isNotNull(), F.array(*[F.lit(x) for x in labels])[i])

    return rows.select(
        "school_id", "district_id", "n", "rate_bp",
        F.when(~F.coalesce(F.col("_prev_sup"), F.lit(True)), F.col("prior_rate_bp")).alias("prior_rate_bp"),
        change.alias("change_bp"), names(STATUS_NAMES, status_i).alias("status_level"),
        names(CHANGE_NAMES, change_i).alias("change_level"),
        F.when(~F.col("suppressed"), names(RATING_NAMES, rating_i)).alias("rating"), "suppressed")


def school_profile_clusters(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Schools clustered (k-means on standardized level mix, progress rate and log size) into profiles.

    A school without students matched to the year before has no progress rate.
    It takes no part in the clustering, and its cluster and rate are null.
    """
    checkpoint_dir(spark)
    inp = inputs(spark, data_dir)
    mix = level_mix(inp, year, min_records=1)
    rates = progress.progress_counts(flags(inp).where(F.col("test_year") == year), ["school_id"]) \
        .select("school_id", F.col("rate_bp"))
    schools = inp.schools.select("school_id").distinct()
    feats = mix.join(schools, "school_id").join(rates, "school_id", "left").select(
        "school_id", "n", *[f"share_{lv}" for lv in range(1, 5)],
        F.col("rate_bp").cast("double").alias("rate_bp"),
        F.log1p(F.col("n").cast("double")).alias("log_n"))
    feats = cut_lineage(feats)
    cols = [f"share_{lv}" for lv in range(1, 5)] + ["rate_bp", "log_n"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=PROFILE_CLUSTERS, seed=MODEL_SEED, featuresCol="features", predictionCol="cluster"),
    ]).fit(feats.where("rate_bp IS NOT NULL"))
    out = model.transform(feats.where("rate_bp IS NOT NULL")).select(*feats.columns, "cluster") \
        .unionByName(feats.where("rate_bp IS NULL").withColumn("cluster", F.lit(None).cast("int")))
    return out.select("school_id", "cluster", "n", *[f"share_{lv}" for lv in range(1, 5)],
                      F.col("rate_bp").cast("long").alias("rate_bp"))

"""What lies ahead for districts and students: forecast learners, and the paths that students commonly take."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.functions.codes import ENROLLMENT_KINDERGARTEN, clean_code, el_flag, parse_grade
from proglens.plans.common import REPORT_YEAR, inputs, representative, school_districts
from proglens.sources.store import cut_lineage

# Years whose new learners are averaged, and the top grade.
NEW_YEARS, TOP_GRADE = 3, 12
# One in this many students must follow a path for it to be common.
ONE_IN = 100


def el_forecast(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """English learners per district and grade of `year`, and how many to expect the year after.

    Learners of the grade below continue at the state's latest rate. New ones are the mean
    of the last NEW_YEARS years: learners who weren't in the grade below the year before.
    """
    inp = inputs(spark, data_dir)
    rows = inp.enrollments.where(el_flag("el_status") & F.col("school_year").between(year - NEW_YEARS, year)) \
        .select("student_id", "school_id", F.col("school_year").alias("y"), parse_grade("grade", ENROLLMENT_KINDERGARTEN).alias("grade")) \
        .where(F.col("grade").isNotNull())
    learners = cut_lineage(rows.join(school_districts(inp), "school_id", "left").select("student_id", "y", "grade", "district_id").distinct())
    # The year and grade in which a learner continues.
    before = learners.select("student_id", F.col("y") + 1, F.col("grade") + 1, F.lit(True)).toDF("student_id", "y", "grade", "stayed").distinct()
    after = learners.select("student_id", "y", "grade", F.lit(True).alias("there")).distinct()
    rates = before.where(F.col("y") == year).join(after, ["student_id", "y", "grade"], "left").groupBy("grade") \
        .agg((F.count("there") / F.count(F.lit(1))).alias("stay_rate"))
    now = learners.where(F.col("y") == year).groupBy("district_id", "grade").agg(F.count(F.lit(1)).alias("n_2019"))
    continuing = now.where(F.col("grade") < TOP_GRADE).select("district_id", (F.col("grade") + 1).alias("grade"), "n_2019").join(rates, "grade") \
        .select("district_id", "grade", (F.col("n_2019") * F.col("stay_rate")).alias("n_continuing"))
    new = learners.where(F.col("y") > year - NEW_YEARS).join(before, ["student_id", "y", "grade"], "left_anti") \
        .groupBy("district_id", "grade").agg((F.count(F.lit(1)) / NEW_YEARS).alias("n_new"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    parts = now.unionByName(continuing, allowMissingColumns=True).unionByName(new, allowMissingColumns=True) \
        .groupBy("district_id", "grade").agg(total("n_2019"), total("n_continuing"), total("n_new"))
    return parts.withColumn("n_forecast", F.col("n_continuing") + F.col("n_new")).where("n_2019 > 0 OR n_forecast > 0")


def common_student_paths(spark: SparkSession, data_dir: str, one_in: int = ONE_IN) -> DataFrame:
    """Paths through levels (L1 to L4) and reclassification (RFEP) that at least one in `one_in` students follow.

    A student has one step a year. Steps in between may be left out, so a path shows an order
    of events, whenever they happened, and one that many students leave shows where they get stuck.
    """
    inp = inputs(spark, data_dir)
    exits = inp.enrollments.where(clean_code("el_status") == "RFEP").select("student_id", F.col("school_year").alias("y"), F.lit("RFEP").alias("step"))
    levels = representative(inp).select("student_id", F.col("test_year").alias("y"), F.concat(F.lit("L"), "level").alias("step"))
    steps = exits.unionByName(levels).groupBy("student_id", "y").agg(F.max("step").alias("step"))   # RFEP sorts after L4
    paths = cut_lineage(steps.groupBy("student_id").agg(F.array_sort(F.collect_list(F.struct("y", "step"))).alias("steps"))
                        .select(F.transform("steps", lambda s: F.array(s["step"])).alias("sequence")))
    students, longest = paths.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    if not students:
        return spark.createDataFrame([], "path string, n_steps int, n_students long, share_bp long")
    least = -(-students // one_in)
    # Half a student less, so that rounding never asks for one more.
    found = PrefixSpan(minSupport=(least - 0.5) / students, maxPatternLength=longest).findFrequentSequentialPatterns(paths)
    return found.select(F.array_join(F.flatten("sequence"), ">").alias("path"), F.size("sequence").alias("n_steps"), F.col("freq").alias("n_students"),
                        F.floor(F.col("freq") * 10000 / students).alias("share_bp"))

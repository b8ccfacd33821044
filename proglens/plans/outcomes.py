"""What becomes of English learners: reclassification, later achievement, exit scores, district reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code, el_flag
from proglens.operators.dedup import pick_max
from proglens.operators.levels import TOP_LEVEL, cut_bands
from proglens.operators.progress import pair_prior_year, progress_met
from proglens.plans.common import REPORT_YEAR, flags, inputs, representative, school_districts, student_attributes

# Achievement level from which a student meets the standard of a content test.
MEETS_STANDARD = 3
# English learners who entered US schools before this day are long-term ones in the 2019 report.
LONG_TERM_BEFORE = dt.date(2014, 7, 1)


def learner_years(enrollments: DataFrame) -> DataFrame:
    """Per student: el_years, the school years as an English learner, and rfep_year, the first reclassified one."""
    rfep = clean_code("el_status") == "RFEP"
    return enrollments.where(el_flag("el_status") | rfep).groupBy("student_id").agg(
        F.collect_set(F.when(el_flag("el_status"), F.col("school_year"))).alias("el_years"),
        F.min(F.when(rfep, F.col("school_year"))).alias("rfep_year"))


def yearly_achievement(academic: DataFrame) -> DataFrame:
    """One achievement level per student, year and subject: the latest finished sitting, then the highest id."""
    finished = academic.where(F.col("achievement_level").isNotNull()).withColumn("subject", clean_code("subject"))
    return pick_max(finished, ["student_id", "test_year", "subject"], [F.col("tested_on"), F.col("academic_id")],
                    ["achievement_level"]).withColumnRenamed("achievement_level", "level")


def reclassification_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later achievement of students reclassified in a year, next to those who stayed English learners.

    A score counts for its student's own reclassification year, or, while the
    student is still a learner, for every earlier year as a learner. So each
    score meets its student once and is then copied to a few years.
    """
    inp = inputs(spark, data_dir)
    students = learner_years(inp.enrollments).withColumn("reclassified", F.array_min("el_years") < F.col("rfep_year"))
    scores = pair_prior_year(yearly_achievement(inp.academic_results), ["student_id", "subject"], carry=("level",))
    test_year, rfep_year = F.col("test_year"), F.col("rfep_year")
    exited = F.col("reclassified") & (rfep_year < test_year)
    learner = F.array_contains("el_years", test_year) & (rfep_year.isNull() | (rfep_year > test_year))
    rows = scores.join(students, "student_id").select(
        "test_year", "subject", "level", "prior_level",
        F.when(exited, "RECLASSIFIED").otherwise("STAYED_EL").alias("student_group"),
        F.explode(F.when(exited, F.array("rfep_year"))
                  .when(learner, F.filter("el_years", lambda y: y < test_year))).alias("reclass_year"))
    groups = rows.groupBy("reclass_year", "test_year", "subject", "student_group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("level").alias("mean_level"),
        F.count("prior_level").alias("n_matched"), F.count_if(progress_met()).alias("n_met"))
    years = students.where("reclassified").select(rfep_year.alias("reclass_year")).distinct()
    return groups.join(years, "reclass_year", "left_semi")


def school_year_of(day) -> Column:
    """School year of a date: named by its spring, starting on July 1."""
    return F.year(day) + (F.month(day) >= 7).cast("int")


def years_at_risk(inp, attributes: tuple[str, ...] = ()) -> DataFrame:
    """A row per student and school year in which a learner of the year before was reclassified or stayed one.

    Has years_in_us (1 or more), reclassified, us_entry_date and the named attributes of the student.
    """
    year, rfep_year = F.col("school_year"), F.col("rfep_year")
    at_risk = learner_years(inp.enrollments) \
        .select("student_id", "el_years", "rfep_year", F.explode("el_years").alias("_last")) \
        .withColumn("school_year", F.col("_last") + 1) \
        .where((rfep_year.isNull() & F.array_contains("el_years", year)) | (rfep_year == year)
               | ((rfep_year > year) & F.array_contains("el_years", year)))
    return at_risk.join(student_attributes(inp, ["us_entry_date", *attributes]), "student_id").select(
        "student_id", "school_year", (year - school_year_of("us_entry_date")).cast("int").alias("years_in_us"),
        rfep_year.eqNullSafe(year).alias("reclassified"), "us_entry_date", *attributes).where("years_in_us >= 1")


def years_to_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year in US schools, how many learners were reclassified and the share still learning after it.

    The share is a product of yearly shares (a survival curve), so students who
    leave or have not been reclassified yet count for as long as they are seen.
    """
    curve = years_at_risk(inputs(spark, data_dir)).groupBy("years_in_us") \
        .agg(F.count(F.lit(1)).alias("n_at_risk"), F.count_if("reclassified").alias("n_reclassified"))
    # One row per year of schooling: a few dozen rows at any scale.
    so_far = Window.orderBy("years_in_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.withColumn("share_still_el", F.product(1 - F.col("n_reclassified") / F.col("n_at_risk")).over(so_far))


def exit_score_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and grade, the proficiency score that best predicts meeting the language arts standard.

    Pairs are counted per score first; running sums over those counts then give
    the agreement of every candidate score at once.
    """
    inp = inputs(spark, data_dir)
    ela = yearly_achievement(inp.academic_results.where(clean_code("subject") == "ELA")).select(
        "student_id", "test_year", (F.col("level") >= MEETS_STANDARD).alias("meets"))
    reps = representative(inp).select("student_id", "test_year", "grade", "overall_ss")
    scores = reps.join(ela, ["student_id", "test_year"]).groupBy("test_year", "grade", "overall_ss").agg(
        F.count_if("meets").alias("_meets"), F.count_if(~F.col("meets")).alias("_fails"))
    group = Window.partitionBy("test_year", "grade").orderBy("overall_ss")
    below = F.coalesce(F.sum("_fails").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    agree = below + F.sum("_meets").over(group.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    official = cut_bands(inp.cut_scores).where(F.col("level") == TOP_LEVEL).select(
        "test_year", "grade", F.col("min_ss").alias("official_ss"))
    best = F.struct("_agree", -F.col("overall_ss"))
    return scores.withColumn("_agree", agree).join(official, ["test_year", "grade"], "left") \
        .groupBy("test_year", "grade", "official_ss").agg(
            F.sum(F.col("_meets") + F.col("_fails")).alias("n"), F.sum("_meets").alias("n_meets"),
            F.max_by("overall_ss", best).alias("best_ss"), F.max("_agree").alias("n_agree_best"),
            F.sum(F.when(F.col("overall_ss") >= F.col("official_ss"), F.col("_meets"))
                  .when(F.col("overall_ss") < F.col("official_ss"), F.col("_fails"))).alias("n_agree_official")) \
        .select("test_year", "grade", "n", "n_meets", "best_ss", "n_agree_best", "official_ss", "n_agree_official")


def _learners_by_scope(inp, year: int) -> DataFrame:
    """Learners and exited students of `year`, once per district with such a row and once for the state."""
    now, learner, rfep = F.col("school_year") == year, el_flag("el_status"), clean_code("el_status") == "RFEP"
    places = inp.enrollments.where(F.col("school_year").isin(year - 1, year) & (learner | rfep)) \
        .join(school_districts(inp), "school_id", "left").groupBy("student_id", "district_id").agg(
            F.bool_or(now & learner).alias("_el"), F.bool_or(now & rfep).alias("_rfep"),
            F.bool_or(~now & learner).alias("_was_el"))
    place = F.struct("district_id", "_el", "_rfep")
    students = places.groupBy("student_id").agg(
        F.collect_list(place).alias("_places"), F.bool_or("_el").alias("_any_el"),
        F.bool_or("_rfep").alias("_any_rfep"), F.bool_or("_was_el").alias("_was_el"))
    state = F.array(F.struct(F.lit("STATE").alias("scope"), F.lit(None).cast("long").alias("district_id"),
                             F.col("_any_el").alias("_el"), F.col("_any_rfep").alias("_rfep")))
    districts = F.transform("_places", lambda p: F.struct(
        F.lit("DISTRICT").alias("scope"), p["district_id"].alias("district_id"), p["_el"].alias("_el"),
        p["_rfep"].alias("_rfep")))
    return students.select("student_id", "_any_el", "_was_el", F.inline(F.concat(state, districts))).select(
        "student_id", "scope", "district_id", F.col("_el").alias("learner"),
        (F.col("_rfep") & F.col("_was_el") & ~F.col("_any_el")).alias("exited")).where("learner OR exited")


def district_el_report(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """English learner counts of each district and the state, for all students and for those with disabilities."""
    inp = inputs(spark, data_dir)
    tests = flags(inp).where(F.col("test_year") == year).select("student_id", "level", "met")
    attrs = student_attributes(inp, ["sped", "us_entry_date"]).select("student_id", "sped", "us_entry_date")
    rows = _learners_by_scope(inp, year).join(tests, "student_id", "left").join(attrs, "student_id", "left") \
        .withColumn("sped_only", F.explode(F.when(F.col("sped"), F.array(F.lit(False), F.lit(True)))
                                           .otherwise(F.array(F.lit(False)))))
    learner, proficient = F.col("learner"), F.coalesce(F.col("level") == TOP_LEVEL, F.lit(False))
    return rows.groupBy("scope", "district_id", "sped_only").agg(
        F.count_if(learner).alias("n_el"),
        F.count_if(learner & F.col("level").isNotNull()).alias("n_tested"),
        F.count_if(learner & proficient).alias("n_proficient"),
        F.count_if(learner & F.col("met").isNotNull()).alias("n_matched"),
        F.count_if(learner & F.col("met")).alias("n_met"),
        F.count_if(learner & (F.col("us_entry_date") < F.lit(LONG_TERM_BEFORE)) & ~proficient).alias("n_long_term"),
        F.count_if("exited").alias("n_exited"))

"""What leads to reclassification, and what it does to later scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code
from proglens.operators.dedup import pick_max
from proglens.operators.hazards import fit_hazards
from proglens.operators.matching import match_without_replacement
from proglens.operators.progress import pair_prior_year
from proglens.plans.common import inputs, output_path, representative, student_attributes
from proglens.plans.outcomes import learner_years, years_at_risk
from proglens.sources.store import cut_lineage, write_table

FACTORS = ("SPED", "ECON_DISADV", "AGE_AT_ENTRY", "PRIOR_LEVEL")
# Points by which the language arts scores of a pair may differ in the year before.
CALIPER = 10


def _levels_before(inp) -> DataFrame:
    """Each student's proficiency level, under the school year that follows the test."""
    return representative(inp).select("student_id", (F.col("test_year") + 1).alias("school_year"), "level")


def factor_rows(inp) -> DataFrame:
    """The student-years at risk of reclassification with all `FACTORS`, null where one is unknown."""
    rows = years_at_risk(inp, ("sped", "econ_disadv", "birth_date")).join(_levels_before(inp), ["student_id", "school_year"])
    values = (F.col("sped"), F.col("econ_disadv"), F.datediff("us_entry_date", "birth_date") / 365.25, F.col("level"))
    return rows.select("years_in_us", "reclassified", *[v.cast("double").alias(f) for f, v in zip(FACTORS, values, strict=True)])


def reclassification_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How disability, poverty, age at arrival and proficiency each change the rate of reclassification, all else equal.

    Students are compared with those who have been in US schools equally long. A
    rate_ratio above 1 speeds reclassification up. Coefficient, ratio and error
    are null if the data don't determine them.
    """
    fit = fit_hazards(factor_rows(inputs(spark, data_dir)), "years_in_us", "reclassified", FACTORS)
    known = fit.coefficients is not None
    rows = [(name, float(fit.coefficients[i]) if known else None, float(fit.covariance[i, i] ** 0.5) if known else None,
             fit.n_rows, fit.n_events) for i, name in enumerate(FACTORS)]
    return spark.createDataFrame(rows, "factor string, coefficient double, std_error double, n_rows long, n_reclassified long").select(
        "factor", "coefficient", F.exp("coefficient").alias("rate_ratio"), "std_error", "n_rows", "n_reclassified")


def comparable_students(inp) -> DataFrame:
    """A row per student and year of being reclassified or staying a learner, with the scores before and after and the traits to match."""
    sittings = inp.academic_results.where((clean_code("subject") == "ELA") & F.col("scale_score").isNotNull())
    scores = pick_max(sittings, ["student_id", "test_year"], [F.col("tested_on"), F.col("academic_id")], ["scale_score", "grade"])
    changes = pair_prior_year(scores, carry=("scale_score", "grade")).where("prior_scale_score IS NOT NULL").select(
        "student_id", F.col("test_year").alias("school_year"), F.col("prior_grade").alias("grade"),
        F.col("prior_scale_score").alias("score_before"), F.col("scale_score").alias("score_after"))
    year, rfep_year = F.col("school_year"), F.col("rfep_year")
    exited = F.coalesce((F.array_min("el_years") < rfep_year) & (rfep_year == year), F.lit(False))
    stayed = F.array_contains("el_years", year) & (rfep_year.isNull() | (rfep_year > year))
    return changes.join(learner_years(inp.enrollments), "student_id").where(exited | stayed) \
        .join(_levels_before(inp), ["student_id", "school_year"]).join(student_attributes(inp, ["sped"]), "student_id", "left") \
        .select("student_id", year.alias("reclass_year"), exited.alias("reclassified"), "grade", "level", "sped", "score_before", "score_after")


def effect_summary(pairs: DataFrame) -> DataFrame:
    """Per year, and for all years under a null year: how much more reclassified students gained than their matches.

    gap_before, the mean difference of the scores they were matched on, shows how well the pairs are balanced.
    """
    difference = (F.col("score_after") - F.col("score_before")) - (F.col("match_after") - F.col("match_before"))
    return pairs.rollup("reclass_year").agg(
        F.count(F.lit(1)).alias("n_reclassified"), F.count("match_id").alias("n_pairs"), F.avg(difference).alias("mean_difference"),
        F.try_divide(F.stddev_samp(difference), F.sqrt(F.count("match_id"))).alias("std_error"),
        F.avg(F.col("score_before") - F.col("match_before")).alias("gap_before"))


def reclassification_effect(spark: SparkSession, data_dir: str, caliper: int = CALIPER) -> DataFrame:
    """Each reclassified student next to one who stayed a learner, with both language arts scores before and after.

    In the year before, the two were in the same grade, at the same proficiency
    level and at most `caliper` points apart; they agree in disability. Nobody
    serves as a match twice. The pairs are stored as `reclassification_pairs`, the
    estimate they give (`effect_summary`) as `reclassification_effect`.
    """
    students = cut_lineage(comparable_students(inputs(spark, data_dir)))
    stayed = students.where("NOT reclassified")
    matched = match_without_replacement(students.where("reclassified"), stayed, "student_id", "reclass_year", ["grade", "level", "sped"],
                                        "score_before", caliper)
    theirs = stayed.select(F.col("student_id").alias("match_id"), "reclass_year", F.col("score_before").alias("match_before"),
                           F.col("score_after").alias("match_after"))
    pairs = write_table(matched.join(theirs, ["match_id", "reclass_year"], "left").select(
        "student_id", "reclass_year", "score_before", "score_after", "match_id", "match_before", "match_after"),
        output_path(spark, data_dir, "reclassification_pairs"))
    write_table(effect_summary(pairs), output_path(spark, data_dir, "reclassification_effect"))
    return pairs

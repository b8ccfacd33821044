"""Data for publication: rates without recoverable small groups, effects of new cuts, research files."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code, rate_bp
from proglens.operators.levels import TOP_LEVEL, with_level
from proglens.operators.progress import MIN_N, progress_met
from proglens.plans.common import REPORT_YEAR, flags, inputs, output_path, prior_pairs, school_districts, \
    student_attributes, year_lit
from proglens.sources.store import cut_lineage, write_table


def cut_score_change_impact(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Per school, the progress rate of `year` under its own cut scores and under those of the year before."""
    inp = inputs(spark, data_dir)
    pairs = prior_pairs(inp).where((F.col("test_year") == year) & F.col("prior_level").isNotNull())
    # The old bands apply to new scores, so the outer ones are open.
    old = inp.cut_scores.where(F.col("test_year") == year - 1).select(
        year_lit(year).alias("test_year"), "grade", "level",
        F.when(F.col("level") > 1, F.col("min_ss")).otherwise(F.lit(-2**31)).alias("min_ss"),
        F.when(F.col("level") < TOP_LEVEL, F.col("max_ss")).otherwise(F.lit(2**31 - 1)).alias("max_ss"))
    both = with_level(pairs, old, level="old_level").select(
        "school_id", progress_met().alias("new"), progress_met("old_level").alias("old"))
    return both.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("new").alias("n_met_new"), F.count_if("old").alias("n_met_old"),
        F.count_if(F.col("new") != F.col("old")).alias("n_changed")) \
        .withColumn("effect_bp", rate_bp("n_met_new", "n") - rate_bp("n_met_old", "n"))


def protect_cells(upper: DataFrame, lower: DataFrame, keys: list[str], unit: str) -> DataFrame:
    """Hide one more lower cell where the hidden ones could be worked out from the upper cell.

    Both tables hold n and hidden_as; `keys` lead from a lower cell to its upper
    cell. A single hidden cell below a shown total is that total minus the
    others; a hidden total above shown cells is their sum. Either way the
    smallest shown cell is hidden too (of equal ones, the smallest `unit`).
    """
    hidden = F.col("hidden_as").isNotNull()
    below = lower.groupBy(*keys).agg(
        F.count_if(hidden).alias("_hidden"), F.min(F.when(~hidden, F.struct("n", unit)))[unit].alias("_smallest"))
    exposed = upper.select(*keys, hidden.cast("int").alias("_upper")).join(below, keys) \
        .where("_upper + _hidden = 1").select(*keys, F.col("_smallest").alias(unit), F.lit("PROTECTING").alias("_also"))
    return lower.join(exposed, [*keys, unit], "left") \
        .withColumn("hidden_as", F.coalesce("hidden_as", "_also")).drop("_also")


def protected_progress_rates(spark: SparkSession, data_dir: str, min_n: int = MIN_N) -> DataFrame:
    """Progress rates of the state, districts and schools, safe against subtraction from totals."""
    inp = inputs(spark, data_dir)
    met = flags(inp).where(F.col("met").isNotNull())
    counts = met.groupBy("test_year", "school_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("met").alias("n_met"))
    # All three levels read these counts, one row per school and year.
    counts = cut_lineage(counts.join(school_districts(inp), "school_id"))

    def cells(*keys: str) -> DataFrame:
        return counts.groupBy("test_year", *keys).agg(F.sum("n").alias("n"), F.sum("n_met").alias("n_met")) \
            .withColumn("hidden_as", F.when(F.col("n") < min_n, "SMALL"))

    state = cells()
    districts = protect_cells(state, cells("district_id"), ["test_year"], "district_id")
    schools = protect_cells(districts, cells("district_id", "school_id"), ["test_year", "district_id"], "school_id")
    shown, no_id = F.col("hidden_as").isNull(), F.lit(None).cast("long")
    parts = [state.withColumns({"scope": F.lit("STATE"), "district_id": no_id, "school_id": no_id}),
             districts.withColumns({"scope": F.lit("DISTRICT"), "school_id": no_id}),
             schools.withColumn("scope", F.lit("SCHOOL"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "test_year", "scope", "district_id", "school_id", F.when(shown, F.col("n")).alias("n"),
        F.when(shown, F.col("n_met")).alias("n_met"), F.when(shown, rate_bp("n_met", "n")).alias("rate_bp"), "hidden_as")


TRAITS = ["test_year", "grade", "district_id", "ethnicity", "sped"]


def generalize(rows: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Rows whose traits at least `min_n` rows share, after blanking district and then ethnicity where needed.

    Rows in smaller groups lose their district and are counted again among
    themselves, then their ethnicity; what is still too rare is withheld. The
    counting runs on distinct combinations, whatever the number of rows.
    """
    n, n2, n3 = F.col("_n"), F.col("_n2"), F.col("_n3")
    groups = rows.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_n2", F.sum(F.when(n < min_n, n)).over(Window.partitionBy("test_year", "grade", "ethnicity", "sped"))) \
        .withColumn("_n3", F.sum(F.when((n < min_n) & (n2 < min_n), n)).over(
            Window.partitionBy("test_year", "grade", "sped")))
    blanks = groups.select(
        *[F.col(c).alias(f"_{c}") for c in TRAITS],
        F.when(n >= min_n, 0).when(n2 >= min_n, 1).when(n3 >= min_n, 2).alias("_blanks")).where("_blanks IS NOT NULL")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRAITS]
    return rows.join(blanks, same) \
        .withColumn("district_id", F.when(F.col("_blanks") < 1, F.col("district_id"))) \
        .withColumn("ethnicity", F.when(F.col("_blanks") < 2, F.col("ethnicity"))) \
        .drop("_blanks", *[f"_{c}" for c in TRAITS])


def deidentified_research_file(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Student-level progress without identities; writes the release file.

    Research ids are keyed hashes of the student ids. The key is `secret`; without
    one, a random key is drawn for this file and forgotten, so no later file links
    to it. Query plans show the key: keep the application's event logs as private.
    """
    inp = inputs(spark, data_dir)
    key = secret or secrets.token_hex(32)
    attrs = student_attributes(inp, ["ethnicity", "sped"]).select(
        "student_id", clean_code("ethnicity").alias("ethnicity"), "sped")
    rows = flags(inp).where(F.col("met").isNotNull()).join(school_districts(inp), "school_id", "left") \
        .join(attrs, "student_id", "left").select("student_id", *TRAITS, "prior_level", "level", "met")
    inner = F.sha2(F.concat(F.lit(key), F.col("student_id").cast("string")), 256)
    released = generalize(rows).select(F.sha2(F.concat(F.lit(key), inner), 256).alias("research_id"),
                                       *TRAITS, "prior_level", "level", "met")
    # Stored in the order of the new ids, as the old order could give students away.
    return write_table(released.repartition("research_id").sortWithinPartitions("research_id", "test_year"),
                       output_path(spark, data_dir, "research_file"))

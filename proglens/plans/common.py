"""Derived inputs shared by many jobs."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.operators import progress
from proglens.operators.dedup import latest_version
from proglens.session import output_root
from proglens.sources.tables import Inputs

REPORT_YEAR = 2019


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def representative(inp: Inputs, require_school: bool = False) -> DataFrame:
    """Representative record per student and year, with its level.

    Every delivered copy of a result is a candidate, so a re-delivery that
    fills in a missing field counts.
    """
    records = inp.test_results.select(*progress.SCORE_COLUMNS)
    cand = progress.summative_candidates(records, inp.cut_scores, require_school)
    return progress.representative_records(cand)


def prior_pairs(inp: Inputs) -> DataFrame:
    """Representative records with the level and school of exactly the year before."""
    return progress.pair_prior_year(representative(inp), carry=("level", "school_id", "overall_ss"))


def flags(inp: Inputs) -> DataFrame:
    return progress.flag_progress(prior_pairs(inp))


# Descriptive columns of a change-feed image.
STUDENT_ATTRIBUTES = ["first_name", "last_name", "birth_date", "gender", "ethnicity", "home_language", "sped",
                      "econ_disadv", "us_entry_date"]


def student_attributes(inp: Inputs, columns: list[str] | None = None) -> DataFrame:
    """Latest non-delete change-feed image per student (one row per student_id).

    Name the attributes a job needs: the pick carries them in one struct,
    which the optimizer cannot prune later, so only named columns are read.
    """
    cols = ["update_id", "updated_at", *(columns or STUDENT_ATTRIBUTES)]
    return latest_version(inp.student_updates, columns=cols, skip_deletes=True)


def school_districts(inp: Inputs) -> DataFrame:
    """school_id -> district_id; school_id is unique in the directory."""
    return inp.schools.select("school_id", "district_id").dropDuplicates(["school_id"])


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where a job writes `table` for the inputs in `data_dir`; every input path has a folder of its own."""
    path = data_dir.rstrip("/")
    name = f"{path.rsplit('/', 1)[-1] or 'data'}-{sha256(path.encode()).hexdigest()[:16]}"
    return f"{output_root(spark)}/{name}/{table}"


def year_lit(year: int):
    return F.lit(year).cast("int")

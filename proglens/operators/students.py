"""The student change feed: versions, current rows and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code, title_words
from proglens.operators.dedup import pick_max

ATTRIBUTES = ["first_name", "last_name", "birth_date", "gender", "ethnicity", "home_language",
              "sped", "econ_disadv", "us_entry_date"]


FEED_COLUMNS = ["student_id", "update_id", "op", "updated_at", *ATTRIBUTES]


def timeline(updates: DataFrame) -> DataFrame:
    """Every distinct feed row with `valid_to`, the time of the student's next row; deletes included.

    Rows are ordered by updated_at, then update_id. Partitioned by student, so groups are small.
    """
    w = Window.partitionBy("student_id").orderBy("updated_at", "update_id")
    return updates.select(*FEED_COLUMNS).dropDuplicates().withColumn("valid_to", F.lead("updated_at").over(w))


def merge_timeline(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of feed rows into a stored time line.

    Only the students of the batch are put in order again, so a row that
    arrives after newer ones still splits the right interval. Batches in any
    order, repeated or all at once give the same table.
    """
    students = batch.select("student_id").distinct()
    same = F.col("_new.student_id").eqNullSafe(F.col("_old.student_id"))
    old = stored.alias("_old")
    touched = old.join(students.alias("_new"), same, "left_semi").select(*FEED_COLUMNS)
    return old.join(students.alias("_new"), same, "left_anti") \
        .unionByName(timeline(touched.unionByName(batch.select(*FEED_COLUMNS))))


def version_view(rows: DataFrame) -> DataFrame:
    """The versions of a time line: each insert or update opens one, the student's next row closes it.

    Deletes close the open version and open none. Rows with equal updated_at
    give the earlier one a zero-length version.
    """
    return rows.where(clean_code("op") != "D").select(
        "student_id", "update_id", F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *ATTRIBUTES)


def versions(updates: DataFrame) -> DataFrame:
    """Validity intervals per student from the whole change feed."""
    return version_view(timeline(updates))


def latest_rows(updates: DataFrame) -> DataFrame:
    """Latest row per student by (updated_at, update_id), deletes included as tombstones."""
    cols = ["update_id", "op", "updated_at", *ATTRIBUTES]
    return pick_max(updates, ["student_id"], [F.col("updated_at"), F.col("update_id")], cols)


def merge_current(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of feed rows into a latest-row table (tombstones kept).

    The newer of the stored row and the batch rows wins per student, so
    batches applied in any order, repeated or all at once give the same table.
    """
    cols = ["student_id", "update_id", "op", "updated_at", *ATTRIBUTES]
    return latest_rows(stored.select(*cols).unionByName(batch.select(*cols)))


def current_view(latest: DataFrame) -> DataFrame:
    """Remaining students of a latest-row table, home_language title-cased per word."""
    return latest.where(clean_code("op") != "D").select(
        "student_id", "updated_at", "first_name", "last_name", "birth_date", "gender", "ethnicity",
        title_words("home_language").alias("home_language"), "sped", "econ_disadv", "us_entry_date")

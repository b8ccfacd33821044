"""Enrollment spells: validating rows and merging them into continuous spells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stands for "still enrolled" when comparing the ends of open spells.
OPEN_END = dt.date(9999, 12, 31)


def valid_enrollments(enrollments: DataFrame) -> DataFrame:
    """Distinct rows with an entry date and no exit before entry."""
    ok = F.col("entry_date").isNotNull() & (F.col("exit_date").isNull()
                                            | (F.col("exit_date") >= F.col("entry_date")))
    return enrollments.dropDuplicates().where(ok)


def covers(day, entry="entry_date", exit_="exit_date"):
    """True when the inclusive spell [entry, exit] (open when exit is null) holds `day`."""
    day = F.lit(day) if isinstance(day, dt.date) else day
    return (F.col(entry) <= day) & (F.col(exit_).isNull() | (F.col(exit_) >= day))


def merge_spells(rows: DataFrame, keys=("student_id", "school_id")) -> DataFrame:
    """Merge overlapping or touching intervals per key into spells (gaps and islands).

    Rows are sorted by entry date inside each key; a row starts a new spell
    when it begins more than one day after the latest end seen so far. The
    window is partitioned by student and school, so each task holds whole,
    small groups.
    """
    keys = list(keys)
    end = F.coalesce(F.col("exit_date"), F.lit(OPEN_END))
    ordered = Window.partitionBy(*keys).orderBy("entry_date", "_end", "enrollment_id")
    prev_end = F.max("_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = (F.when(prev_end.isNull(), F.lit(1))
              .when(prev_end == F.lit(OPEN_END), F.lit(0))
              .when(F.col("entry_date") > F.date_add(prev_end, 1), F.lit(1)).otherwise(F.lit(0)))
    marked = rows.withColumn("_end", end).withColumn("_starts", starts)
    islands = marked.withColumn("_spell", F.sum("_starts").over(
        ordered.rowsBetween(Window.unboundedPreceding, 0)))
    spells = islands.groupBy(*keys, "_spell").agg(
        F.min("entry_date").alias("spell_start"), F.max("_end").alias("_max_end"),
        F.countDistinct("enrollment_id").alias("n_rows"))
    return spells.select(*keys, "spell_start",
                         F.when(F.col("_max_end") < F.lit(OPEN_END), F.col("_max_end")).alias("spell_end"),
                         "n_rows")

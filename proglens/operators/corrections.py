"""Applying the appeals and rescoring feed to result records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code
from proglens.operators.dedup import pick_max


def deciding_corrections(corrections: DataFrame) -> DataFrame:
    """Per result_id the deciding correction: latest corrected_at, ties to higher correction_id.

    Repeated feed rows are copies of each other and do not change the pick.
    Output: result_id, corrected_at, correction_id, action (trimmed,
    upper-cased), new_overall_ss, new_level.
    """
    feed = corrections.withColumn("action", clean_code("action"))
    return pick_max(feed, ["result_id"], [F.col("corrected_at"), F.col("correction_id")],
                    ["corrected_at", "correction_id", "action", "new_overall_ss", "new_level"])


def apply_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overlay the deciding correction on each record (one row per result_id in).

    RESCORE replaces overall_ss and overall_level (a null new level gives a
    null level); INVALIDATE sets score_status to INVALIDATED; RESTORE keeps the
    original values. Adds `corrected` and `last_correction_id`. Corrections for
    unknown results drop out of this left join.
    """
    return overlay(records.join(deciding_corrections(corrections).drop("corrected_at"), "result_id", "left"))


def overlay(joined: DataFrame) -> DataFrame:
    """Replace the values of records by those of the correction joined to each."""
    rescore = F.col("action") == "RESCORE"
    new = {"corrected": F.col("correction_id").isNotNull(),
           "score_status": F.when(F.col("action") == "INVALIDATE", F.lit("INVALIDATED")).otherwise(F.col("score_status"))}
    for value, corrected in (("overall_ss", "new_overall_ss"), ("overall_level", "new_level")):
        if value in joined.columns:
            new[value] = F.when(rescore, F.col(corrected)).otherwise(F.col(value))
    return joined.withColumns(new).withColumnRenamed("correction_id", "last_correction_id") \
        .drop("corrected_at", "action", "new_overall_ss", "new_level")


def merge_corrections(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of corrections into a results table that keeps both given and corrected values.

    `stored` has one row per result_id with its values as delivered and, in
    `decider`, the correction that decides so far (null without one). A newer
    correction replaces it; older and repeated ones change nothing, so batches in
    any order give the same table. `corrected_view` shows the current values.
    """
    d = deciding_corrections(batch)
    known = [f.name for f in stored.schema["decider"].dataType]
    newer = d.select("result_id", F.struct(*known).alias("_newer"))
    return stored.join(newer, "result_id", "left") \
        .withColumn("decider", F.greatest("decider", "_newer")).drop("_newer")


# Compared from left to right, so the greatest struct is the deciding correction.
DECIDER = "struct<corrected_at: timestamp_ntz, correction_id: long, action: string, new_overall_ss: int, new_level: int>"


def corrected_view(stored: DataFrame) -> DataFrame:
    """Current values of a table kept by `merge_corrections`, as `apply_corrections` gives them."""
    return overlay(stored.select("*", "decider.*").drop("decider"))


def unmatched_corrections(corrections: DataFrame, results: DataFrame) -> DataFrame:
    """Feed rows whose result_id matches no result record (repeats collapsed)."""
    known = results.select("result_id").distinct()
    return corrections.dropDuplicates().join(known, "result_id", "left_anti")


def correction_histories(corrections: DataFrame) -> DataFrame:
    """One row per result_id with every correction it received, in order.

    The history is ordered by corrected_at, then correction_id. Repeated feed
    rows are identical, so a set aggregate drops them while Spark combines
    map-side: only distinct corrections cross the shuffle on result_id, and
    the feed is never sorted as a whole. Output: result_id, n_corrections,
    final_action (action of the last element), history.
    """
    entry = F.struct(F.col("corrected_at"), F.col("correction_id"),
                     clean_code("action").alias("action"), F.col("new_overall_ss"))
    grouped = corrections.groupBy("result_id").agg(F.sort_array(F.collect_set(entry)).alias("_h"))
    history = F.transform("_h", lambda c: F.struct(
        c["correction_id"].alias("correction_id"), c["action"].alias("action"),
        c["new_overall_ss"].alias("new_overall_ss"), c["corrected_at"].alias("corrected_at")))
    return grouped.select(
        "result_id", F.size("_h").alias("n_corrections"),
        F.element_at("_h", -1)["action"].alias("final_action"), history.alias("history"))

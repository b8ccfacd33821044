"""Streaming upserts: score corrections into results, change feed into current students.

Both keep, in the state store, the deciding row per key (latest by event
time, then id) and emit the keys a batch touched (update mode). A late-arriving
older change never replaces a newer one, and repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from proglens.functions.codes import clean_code, title_words
from proglens.operators.corrections import apply_corrections, overlay
from proglens.operators.dedup import pick_max
from proglens.operators.students import ATTRIBUTES, current_view, merge_current
from proglens.sources.schemas import SCORE_CORRECTIONS, STUDENT_UPDATES
from proglens.streaming.running import start_stream
from proglens.streaming.sinks import compact, latest_batch_before, merge_batch, read_batches, read_merged, write_batch


def _start(df: DataFrame, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return start_stream(df.sparkSession, writer, available_now)


def _stream(spark, schema, landing, files_per_batch):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


DECIDER_COLS = ["correction_id", "action", "new_overall_ss", "new_level", "corrected_at"]
CORRECTED_COLS = ["result_id", "score_status", "overall_ss", "overall_level", "corrected", "last_correction_id"]


def start_corrections_merge(spark: SparkSession, landing: str, results: DataFrame, overlay_dir: str,
                            unmatched_dir: str, checkpoint: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the deciding correction per result and upsert it into the results overlay.

    `results` is the static results table (one row per result_id). Deciders
    for unknown results go to `unmatched_dir`.
    """
    feed = _stream(spark, SCORE_CORRECTIONS, landing, files_per_batch).withColumn("action", clean_code("action"))
    deciders = feed.groupBy("result_id").agg(
        F.max_by(F.struct(*DECIDER_COLS), F.struct("corrected_at", "correction_id")).alias("d")) \
        .select("result_id", *[F.col("d")[c].alias(c) for c in DECIDER_COLS])
    known = results.select("result_id").distinct().withColumn("_known", F.lit(True)).cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept for both writes: each would update the state and search all results again.
        marked = batch.hint("shuffle_hash").join(known, "result_id", "left").persist()
        try:
            write_batch(marked.where("_known").drop("_known"), overlay_dir, batch_id)
            write_batch(marked.where("_known IS NULL").drop("_known"), unmatched_dir, batch_id)
        finally:
            marked.unpersist()

    return _start(deciders, handle, checkpoint, available_now)


def latest_deciders(spark: SparkSession, overlay_dir: str) -> DataFrame:
    """The deciding correction of every corrected result, across batches."""
    schema = StructType([f for f in SCORE_CORRECTIONS.fields if f.name in ["result_id", *DECIDER_COLS]])
    stored = read_batches(spark, overlay_dir, schema).where("correction_id IS NOT NULL")
    return pick_max(stored, ["result_id"], [F.col("corrected_at"), F.col("correction_id")], DECIDER_COLS)


def compact_corrections(spark: SparkSession, results: DataFrame, overlay_dir: str) -> None:
    """Replace the batches of the overlay by one table that holds every result once, with its current values.

    The deciding correction stays beside them, so that later batches merge as before.
    """
    def merged() -> DataFrame:
        joined = results.join(latest_deciders(spark, overlay_dir), "result_id", "left")
        return overlay(joined.withColumn("_decider", F.struct(*DECIDER_COLS))).select(*CORRECTED_COLS, "_decider.*")

    compact(spark, overlay_dir, merged)


def corrected_results_table(spark: SparkSession, results: DataFrame, overlay_dir: str) -> DataFrame:
    """Results with the newest decider of the overlay applied (same rules as the batch job)."""
    return apply_corrections(results, latest_deciders(spark, overlay_dir)).select(*CORRECTED_COLS)


STUDENT_COLS = ["update_id", "op", "updated_at", *ATTRIBUTES]


def start_student_updates_merge(spark: SparkSession, landing: str, overlay_dir: str, checkpoint: str,
                                files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest change per student (tombstones included) and upsert it into the student table."""
    feed = _stream(spark, STUDENT_UPDATES, landing, files_per_batch)
    latest = feed.groupBy("student_id").agg(
        F.max_by(F.struct(*STUDENT_COLS), F.struct("updated_at", "update_id")).alias("d")) \
        .select("student_id", *[F.col("d")[c].alias(c) for c in STUDENT_COLS])
    return _start(latest, lambda batch, batch_id: write_batch(batch, overlay_dir, batch_id), checkpoint, available_now)


def latest_changes(spark: SparkSession, overlay_dir: str) -> DataFrame:
    """The newest change per student across batches, deletes included."""
    return merge_current(read_batches(spark, overlay_dir, STUDENT_UPDATES), read_merged(spark, f"{overlay_dir}/deleted", STUDENT_UPDATES))


def compact_students(spark: SparkSession, overlay_dir: str) -> None:
    """Replace the batches of student changes by one table with a row per current student.

    Deletes move to the table `deleted` beside it first, so that an older change
    that arrives later brings no student back, wherever the compaction stops.
    """
    def merged() -> DataFrame:
        latest, gone = latest_changes(spark, overlay_dir), clean_code("op") == "D"
        last = latest_batch_before(spark, f"{overlay_dir}/deleted")
        merge_batch(latest.where(gone), f"{overlay_dir}/deleted", 0 if last is None else last + 1, merge_current, STUDENT_UPDATES)
        return latest.where(~gone).withColumn("home_language", title_words("home_language"))

    compact(spark, overlay_dir, merged)


def current_students_table(spark: SparkSession, overlay_dir: str) -> DataFrame:
    """Current students: newest change per student across batches, deletes removed."""
    return current_view(latest_changes(spark, overlay_dir)).select(
        "student_id", "updated_at", "first_name", "last_name", "birth_date", "home_language", "sped",
        "econ_disadv", "us_entry_date")

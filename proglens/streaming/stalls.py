"""Alerts when a school stops delivering results while it still has untested English learners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from proglens.functions.codes import clean_code, el_flag
from proglens.streaming.ingest import results_stream
from proglens.streaming.running import start_stream
from proglens.streaming.sinks import latest_batch_before, merge_batch, read_batch, read_batches, write_batch

PATIENCE = dt.timedelta(days=14)
# First and last month of the testing window.
TESTING_MONTHS = (2, 5)

_SCHOOL = ["school_id", "test_year"]
_STALL = [*_SCHOOL, "last_arrival_at"]
_ARRIVALS = "school_id long, test_year int, student_id long, loaded_at timestamp_ntz, latest_at timestamp_ntz"
# The row without a school holds the time of the whole feed.
_LAST = "school_id long, test_year int, last_arrival_at timestamp_ntz"
_NOTICES = "school_id long, test_year int, last_arrival_at timestamp_ntz, alert_at timestamp_ntz, n_missing long, resumed_at timestamp_ntz"


def silences(arrivals: DataFrame, patience: dt.timedelta) -> DataFrame:
    """Arrivals after which a school sent nothing for longer than `patience`, if that time ends in the testing window.

    `patience` is a day or more, so only the first and last arrival of each day
    are put in order, however many results a school has.
    """
    days = arrivals.groupBy(*_SCHOOL, F.to_date("loaded_at").alias("day")).agg(
        F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("last_arrival_at"))
    alert_at, resumed_at = F.col("alert_at"), F.col("resumed_at")
    return days.select(*_STALL, (F.col("last_arrival_at") + F.lit(patience)).alias("alert_at"),
                       F.lead("first_at").over(Window.partitionBy(*_SCHOOL).orderBy("day")).alias("resumed_at")) \
        .where((resumed_at.isNull() | (resumed_at > alert_at)) & (F.year(alert_at) == F.col("test_year")) & F.month(alert_at).between(*TESTING_MONTHS))


def with_untested(stalls: DataFrame, arrivals: DataFrame, enrollments: DataFrame) -> DataFrame:
    """The stalls at which enrolled learners had no result yet, with their number (n_missing)."""
    schools = stalls.select(*_SCHOOL)
    learners = enrollments.where(el_flag("el_status")).select("school_id", F.col("school_year").alias("test_year"), "student_id") \
        .join(schools, _SCHOOL, "left_semi").distinct()
    tested = arrivals.join(schools, _SCHOOL, "left_semi").groupBy(*_SCHOOL, "student_id").agg(F.min("loaded_at").alias("tested_at"))
    # Stalls of a school lie more than `patience` apart, so a learner meets only a few.
    return learners.join(tested, [*_SCHOOL, "student_id"], "left").join(stalls, _SCHOOL) \
        .where(F.col("tested_at").isNull() | (F.col("tested_at") > F.col("last_arrival_at"))) \
        .groupBy(*_STALL, "alert_at", "resumed_at").agg(F.count(F.lit(1)).alias("n_missing"))


def start_stall_alerts(spark: SparkSession, landing: str, enrollments: DataFrame, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       patience: dt.timedelta = PATIENCE) -> StreamingQuery:
    """Watch result files, which land in the order of loaded_at, and write a notice when a school stalls or resumes.

    Only the first copy of a summative result is a sign of life; the state store
    remembers it. Time is that of the feed: a school's alert is due once any row has
    arrived more than `patience` after the school's last one, so a school that never
    delivers again is reported too. Each alert is in exactly one batch of
    `out_dir/notices`; a later notice without n_missing tells when the school resumed.
    A repeated batch starts from the same tables and writes the same notices.

    Rows that land after newer ones count their students as tested from then on,
    but take no alert back.
    """
    if patience < dt.timedelta(days=1):
        raise ValueError("patience must be a day or more")
    school = F.when(clean_code("test_type") == "SUMMATIVE", F.col("school_id"))
    # Plain columns of fixed width: with a struct among the values, Spark sorts the batch at every step of the aggregation.
    first_copies = results_stream(spark, landing, files_per_batch).withColumn("school_id", school).groupBy("result_id").agg(
        *[F.min_by(c, "loaded_at").alias(c) for c in (*_SCHOOL, "student_id")],
        F.min("loaded_at").alias("loaded_at"), F.max("loaded_at").alias("latest_at")).drop("result_id")
    arrivals_dir, last_dir = f"{out_dir}/arrivals", f"{out_dir}/last"

    def clock(last: DataFrame) -> DataFrame:
        return last.where("school_id IS NULL").select("last_arrival_at")

    def latest(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy(*_SCHOOL).agg(F.max("last_arrival_at").alias("last_arrival_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, arrivals_dir, batch_id)
        rows = read_batch(spark, arrivals_dir, batch_id, _ARRIVALS)
        last = read_batch(spark, last_dir, latest_batch_before(spark, last_dir, batch_id), _LAST)
        since = clock(last).scalar()
        fresh = rows.where(F.col("school_id").isNotNull() & F.coalesce(F.col("loaded_at") >= since, F.lit(True))).select(*_SCHOOL, "loaded_at")
        moved = fresh.withColumnRenamed("loaded_at", "last_arrival_at") \
            .unionByName(rows.agg(F.max("latest_at").alias("last_arrival_at")), allowMissingColumns=True)
        now = clock(merge_batch(moved, last_dir, batch_id, latest, _LAST)).scalar()

        waiting = last.where("school_id IS NOT NULL").withColumnRenamed("last_arrival_at", "loaded_at")
        stalls = silences(fresh.unionByName(waiting), patience).where(F.col("alert_at") < now) \
            .withColumn("reported", F.coalesce(F.col("alert_at") < since, F.lit(False))).persist()
        notices = stalls.where("reported AND resumed_at IS NOT NULL").select(*_STALL, "alert_at", F.lit(None).cast("long").alias("n_missing"), "resumed_at")
        due = stalls.where("NOT reported").drop("reported")
        years = [row.test_year for row in due.select("test_year").distinct().collect()]
        if years:   # most batches need neither the roster nor earlier arrivals, and none needs those of other years
            arrivals = read_batches(spark, arrivals_dir, _ARRIVALS, batch_id + 1).where(F.col("test_year").isin(years))
            notices = notices.unionByName(with_untested(due, arrivals, enrollments.where(F.col("school_year").isin(years))))
        write_batch(notices, f"{out_dir}/notices", batch_id)
        stalls.unpersist()

    writer = first_copies.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return start_stream(spark, writer, available_now)


def stall_notices(spark: SparkSession, out_dir: str) -> DataFrame:
    """All notices as they were written."""
    return read_batches(spark, f"{out_dir}/notices", _NOTICES)


def stall_alerts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """A row per alert, with the time at which the school delivered again, or null."""
    return stall_notices(spark, out_dir).groupBy(*_STALL, "alert_at") \
        .agg(F.max("n_missing").alias("n_missing"), F.min("resumed_at").alias("resumed_at")).where("n_missing IS NOT NULL")

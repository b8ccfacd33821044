"""Student dimension jobs from the change feed, and record linkage between student ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from proglens.functions.codes import clean_code, collapse_spaces
from proglens.functions.text import loose_name, name_key
from proglens.operators import linkage
from proglens.operators.dedup import first_copy, pick_max
from proglens.operators.similarity import within_edits
from proglens.operators.students import FEED_COLUMNS, current_view, latest_rows, merge_current, merge_timeline, version_view
from proglens.plans.common import REPORT_YEAR, inputs, output_path, representative, school_districts, \
    student_attributes
from proglens.plans.indicator import REPORT_CUTOFF
from proglens.sources.schemas import STUDENT_UPDATES
from proglens.sources.store import cut_lineage, write_table
from proglens.streaming.sinks import merge_batch


def _merge_feed(spark: SparkSession, data_dir: str, table: str, merge, schema) -> DataFrame:
    """The student table after the change feed up to the report's cutoff and then all later rows were merged into it."""
    feed, path = inputs(spark, data_dir).student_updates, output_path(spark, data_dir, table)
    later = F.coalesce(F.col("updated_at") > F.lit(REPORT_CUTOFF), F.lit(False))
    merge_batch(feed.where(~later), path, 0, merge, schema)   # starts anew
    return merge_batch(feed.where(later), path, 1, merge, schema)


def student_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned student dimension with validity intervals, kept by merging new feed rows into it.

    The stored table also keeps deletes, so rows that arrive late are put in their place.
    """
    schema = StructType([STUDENT_UPDATES[c] for c in FEED_COLUMNS]).add("valid_to", TimestampNTZType())
    return version_view(_merge_feed(spark, data_dir, "student_timeline", merge_timeline, schema))


def current_students_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per student; a deciding delete removes the student.

    New feed rows are merged into a stored table with the latest row per student. It
    keeps deletes, so that older rows which arrive later can't bring a student back.
    """
    schema = StructType([STUDENT_UPDATES[c] for c in FEED_COLUMNS])
    return current_view(_merge_feed(spark, data_dir, "student_latest", merge_current, schema))


def status_at_test_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student attributes in effect when each test was completed (as-of join on the feed).

    A student's tests and distinct feed rows are merged into one time line
    (feed rows before tests at equal times, feed rows by update_id), and each
    test takes the last feed row before it with a running last-non-null
    window. The work is linear in a student's rows: tests are never paired
    with every feed row of their student.
    """
    inp = inputs(spark, data_dir)
    recs = first_copy(inp.test_results.where(F.col("student_id").isNotNull() & F.col("completed_at").isNotNull())
                      .select("result_id", "student_id", "completed_at", "loaded_at"))
    feed = inp.student_updates.select(
        "student_id", "update_id", "updated_at", "op", "sped", "econ_disadv", "ethnicity", "home_language") \
        .dropDuplicates()
    row = F.struct("update_id", "op", "sped", "econ_disadv", "ethnicity", "home_language")
    updates = feed.select("student_id", F.col("updated_at").alias("_t"), F.lit(0).alias("_kind"),
                          F.col("update_id").alias("_order"), F.lit(None).cast("long").alias("result_id"),
                          row.alias("_u"))
    tests = recs.select("student_id", F.col("completed_at").alias("_t"), F.lit(1).alias("_kind"),
                        F.lit(None).cast("long").alias("_order"), "result_id",
                        F.lit(None).cast(updates.schema["_u"].dataType).alias("_u"))
    line = Window.partitionBy("student_id").orderBy("_t", "_kind", "_order") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    eff = updates.unionByName(tests).withColumn("_eff", F.last("_u", ignorenulls=True).over(line)) \
        .where(F.col("_kind") == 1)
    live = F.col("_eff.op").isNotNull() & (clean_code(F.col("_eff.op")) != "D")
    return eff.select("result_id", "student_id", F.col("_eff.update_id").alias("update_id"),
                      F.when(live, F.col("_eff.sped")).alias("sped"),
                      F.when(live, F.col("_eff.econ_disadv")).alias("econ_disadv"),
                      F.when(live, F.col("_eff.ethnicity")).alias("ethnicity"),
                      F.when(live, F.trim(F.col("_eff.home_language"))).alias("home_language"))


def _live_latest(inp) -> DataFrame:
    latest = latest_rows(inp.student_updates)
    return latest.where(clean_code("op") != "D")


def duplicate_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of student ids sharing a normalized name and birth date."""
    live = _live_latest(inputs(spark, data_dir)).select(
        "student_id", "birth_date", name_key("first_name").alias("_first"), name_key("last_name").alias("_last"))
    keyed = live.where(F.col("_first").isNotNull() & F.col("_last").isNotNull() & F.col("birth_date").isNotNull())
    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = a.join(b, ["_first", "_last", "birth_date"]).where(F.col("a.student_id") < F.col("b.student_id"))
    return pairs.select(F.col("a.student_id").alias("student_id_a"), F.col("b.student_id").alias("student_id_b"),
                        "birth_date")


# Largest edit distance between two loose names for a fuzzy match.
FUZZY_MAX_EDITS = 2


def fuzzy_student_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely duplicate students whose names differ by typos or transliteration.

    Two live students match when they share a birth date and their accent-free
    full names ("first last", case and spacing ignored) are at most two edits
    apart, unless their exact normalized names are equal (those pairs belong to
    duplicate_student_ids). Students are first collapsed to distinct
    (birth date, loose name, exact name) groups; name pairs come from an exact
    edit-distance join that compares only names sharing a segment, and only
    matched groups are expanded back to student ids. Output: both ids
    (student_id_a < student_id_b), the birth date and the edit distance.
    """
    live = _live_latest(inputs(spark, data_dir)).where(
        F.col("birth_date").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    people = live.select(
        "student_id", "birth_date",
        F.concat_ws(" ", loose_name("first_name"), loose_name("last_name")).alias("_full"),
        name_key("first_name").alias("_kf"), name_key("last_name").alias("_kl"))
    # Names are normalized once (Python UDFs) and read five times below.
    people = cut_lineage(people)
    groups = people.select("birth_date", "_full", "_kf", "_kl").distinct()
    near = within_edits(groups, ["birth_date"], "_full", FUZZY_MAX_EDITS)
    same = groups.select("birth_date", F.col("_full").alias("text_a"), F.col("_full").alias("text_b"),
                         F.lit(0).alias("edit_distance")).distinct()
    names = near.unionByName(same)
    ga = groups.select("birth_date", F.col("_full").alias("text_a"), F.col("_kf").alias("_kf_a"),
                       F.col("_kl").alias("_kl_a"))
    gb = groups.select("birth_date", F.col("_full").alias("text_b"), F.col("_kf").alias("_kf_b"),
                       F.col("_kl").alias("_kl_b"))
    key_a, key_b = F.struct("_kf_a", "_kl_a"), F.struct("_kf_b", "_kl_b")
    group_pairs = names.join(ga, ["birth_date", "text_a"]).join(gb, ["birth_date", "text_b"]).where(
        (key_a != key_b) & ((F.col("text_a") != F.col("text_b")) | (key_a < key_b)))
    ids_a = people.select("birth_date", F.col("_full").alias("text_a"), F.col("_kf").alias("_kf_a"),
                          F.col("_kl").alias("_kl_a"), F.col("student_id").alias("_id_a"))
    ids_b = people.select("birth_date", F.col("_full").alias("text_b"), F.col("_kf").alias("_kf_b"),
                          F.col("_kl").alias("_kl_b"), F.col("student_id").alias("_id_b"))
    pairs = group_pairs.join(ids_a, ["birth_date", "text_a", "_kf_a", "_kl_a"]) \
        .join(ids_b, ["birth_date", "text_b", "_kf_b", "_kl_b"])
    return pairs.select(F.least("_id_a", "_id_b").alias("student_id_a"),
                        F.greatest("_id_a", "_id_b").alias("student_id_b"),
                        "birth_date", F.col("edit_distance").cast("int").alias("edit_distance"))


# Compared fields of two student records, and when unequal values count as close.
LINKED_FIELDS = {"first_name": linkage.few_edits, "last_name": linkage.few_edits, "birth_date": linkage.mistyped_date,
                 "gender": None, "home_language": None}
LINKED_ORDERS = [("birth_date", "last_name", "first_name"), ("birth_date", "first_name", "last_name"), ("last_name", "first_name", "birth_date")]


def probable_duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of student ids that more likely than not belong to one child, with that probability.

    No rule says which fields must agree. How much each agreement tells is learned from the
    records themselves, so a pair is also found with a mistyped birth date or
    a changed last name. The learned weights are stored as `linkage_weights`.
    """
    people = cut_lineage(_live_latest(inputs(spark, data_dir)).where("student_id IS NOT NULL").select(
        "student_id", *[F.nullif(loose_name(c), F.lit("")).alias(c) for c in ("first_name", "last_name")], "birth_date",
        *[clean_code(c).alias(c) for c in ("gender", "home_language")]))
    links, weights = linkage.link_records(people, "student_id", LINKED_FIELDS, LINKED_ORDERS)
    learned = [(field, outcome, *(float(table[i, j]) for table in (weights.same, weights.other, weights.evidence)))
               for i, field in enumerate(LINKED_FIELDS) for j, outcome in enumerate(("DIFFERENT", "CLOSE", "EQUAL"))]
    write_table(spark.createDataFrame(learned, "field string, outcome string, same_child double, other_child double, bits double"),
                output_path(spark, data_dir, "linkage_weights"))
    return links.withColumnsRenamed({"id_a": "student_id_a", "id_b": "student_id_b"})


def home_language_summary(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """English learners tested in `year` by home language and district, languages ranked per district."""
    inp = inputs(spark, data_dir)
    reps = representative(inp).where(F.col("test_year") == year).join(school_districts(inp), "school_id")
    lang = student_attributes(inp, ["home_language"]).select(
        "student_id", F.upper(collapse_spaces("home_language")).alias("home_language"))
    rows = reps.join(lang, "student_id", "left").withColumn(
        "home_language", F.coalesce("home_language", F.lit("UNKNOWN")))
    counts = rows.groupBy("district_id", "home_language").agg(F.count(F.lit(1)).alias("n_students"))
    w = Window.partitionBy("district_id").orderBy(F.col("n_students").desc())
    return counts.withColumn("lang_rank", F.dense_rank().over(w))

"""From raw documents to training shards: clean, deduplicate, decontaminate, mix, shard.

Every stage takes (spark, docs, data_dir) and returns what it keeps; data_dir
holds the `labels` and `benchmark` tables that some stages read. Rows are judged
by their texts, also where a doc_id is null or repeated. An empty table passes
through all stages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from threading import local

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from proglens.llm.scratch import Scratch, folders_made
from proglens.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A benchmark item of a few words is a leak if words in random order would hold it less often than this in the whole
# corpus. Names and set phrases are far more frequent than in random order, so the bound is low.
CHANCE = 1e-9


_working = local()   # .folders: working tables of the stages before, in this thread


def _release(docs: DataFrame) -> None:
    """Delete working tables of earlier stages that `docs` no longer reads, which is once their result is stored."""
    _working.folders = [f for f in getattr(_working, "folders", []) if not f.delete(docs)]


def _stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        _release(docs)
        with folders_made() as made:
            kept = work(spark, docs, data_dir)
        _working.folders += made
        return kept
    return run_stage


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a stored number of their own (_row), by which a verdict finds its row whatever the doc_id."""
    return Scratch(spark, "rows").store(docs.select(COLUMNS).withColumn("_row", F.monotonically_increasing_id()), "numbered")


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a model of the labelled ones; all, if the labels tell nothing."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    if not model.informed:
        return docs.select(COLUMNS)
    return toxicity.score_toxicity(docs.select(COLUMNS), model).where("score < 0.5").select(COLUMNS)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the lowest doc_id of each group linked by a similarity of 0.8 on five-word shingles."""
    rows = _numbered(spark, docs)
    groups = near_duplicates.near_duplicate_groups(rows, "_row").select("_row", "component_id")
    members = groups.join(groups.where("_row != component_id").select("component_id").distinct(), "component_id", "left_semi") \
        .join(rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_first"))
    others = members.join(first, "component_id").where("_row != _first").select("_row")
    return rows.join(others, "_row", "left_anti").select(COLUMNS)


@_stage
def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item, or a whole shorter item that chance does not explain."""
    rows = _numbered(spark, docs)
    found = decontamination.find_passages(rows, spark.read.parquet(table_path(data_dir, "benchmark")), "_row", length=10,
                                          by_chance=CHANCE)
    leaks = found.where(F.size("spans") > 0).select("_row")
    return rows.join(leaks, "_row", "left_anti").select(COLUMNS)


@_stage
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, written in an order that keeps the target weights of their sources."""
    return mixing.mix_sources(docs.select(COLUMNS), mixing.tempered_weights(docs), block_rows=1).select(COLUMNS)


@_stage
def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """16 shards of near-equal bytes, each a stretch of the mix as stored; adds shard and slot.

    The mix is the order of rows in the numbered files of the table, so every
    shard keeps the target weights.
    """
    file = F.coalesce(F.regexp_extract("_metadata.file_name", r"^part-(\d{1,9})", 1).try_cast("long"), F.lit(0))
    rows = docs.select(*COLUMNS, (F.shiftleft(file, 33) + F.col("_metadata.row_index")).alias("_order"),
                       F.coalesce("doc_id", F.lit(-1)).alias("_tie"),
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("_size"))
    return sharding.shard_by_bytes(rows, "_order", "_tie", "_size").select(*COLUMNS, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, each stored before the next one reads it."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, data_dir), str(number))
        if number:
            scratch.drop(str(number - 1))
    _release(docs)
    return docs

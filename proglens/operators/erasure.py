"""Erasing deleted students from all tables, so that they stay erased.

Each run stores the tables anew beside those of the run before, and its proof
last. A run counts once its proof is there: readers always find five tables that
belong together, and a run that stopped is simply repeated. What is remembered of
erased students are ids and the time of their delete, none of their data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proglens.functions.codes import clean_code
from proglens.operators.dedup import latest_version
from proglens.sources.schemas import SCHEMAS
from proglens.streaming.sinks import latest_batch_before, read_batch, remove_before, write_batch

# Each table with the id by which its rows are erased, and the table that says whose id that is.
TABLES = {
    "student_updates": ("update_id", "student_updates"),
    "test_results": ("result_id", "test_results"),
    "score_corrections": ("result_id", "test_results"),
    "enrollments": ("enrollment_id", "enrollments"),
    "academic_results": ("academic_id", "academic_results"),
}

_DELETES = "student_id long, update_id long, updated_at timestamp_ntz, op string"
_CLAIMS = "table_name string, row_id long, student_id long"
_PROOF = "student_id long, table_name string, n_erased long"


@dataclass(frozen=True)
class Erasure:
    """Rows erased per student and table, and older copies of the tables that other processes wrote.

    These copies may still hold the students; whoever owns the storage must delete them.
    """
    proof: DataFrame
    outdated: list[str]


def current_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables of the last finished run, empty ones if there is none."""
    run = latest_batch_before(spark, f"{store}/proof")
    return {name: read_batch(spark, f"{store}/{name}", run, SCHEMAS[name]) for name in TABLES}


def erase(tables: dict[str, DataFrame], store: str) -> Erasure:
    """Store `tables` below `store` without the rows of deleted students; all other rows stay, repeats included.

    A student is deleted if their last change is a delete. A result belongs to
    every student that any of its copies names, and so do its corrections. The
    proof counts rows as delivered, a shared one for each of its students.

    Rows that an earlier run erased go again when they are delivered again, also
    without the delete or without the student's id. A student who is inserted anew
    keeps all new rows. `tables` may be `current_tables` of the same store, with
    new deliveries added.
    """
    spark = tables["student_updates"].sparkSession
    before = latest_batch_before(spark, f"{store}/proof")
    run = 0 if before is None else before + 1

    def stored(df: DataFrame, name: str, schema: str) -> DataFrame:
        write_batch(df, f"{store}/{name}", run)
        return read_batch(spark, f"{store}/{name}", run, schema)

    changes = tables["student_updates"].select("student_id", "update_id", "updated_at", "op") \
        .unionByName(read_batch(spark, f"{store}/deletes", before, _DELETES))
    deleted = stored(latest_version(changes).where(clean_code("op") == "D"), "deletes", _DELETES)
    owned = [tables[name].join(deleted, "student_id", "left_semi").select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "student_id")
             for name, (key, owner) in TABLES.items() if owner == name]
    claims = stored(reduce(DataFrame.unionByName, owned, read_batch(spark, f"{store}/claims", before, _CLAIMS)).distinct(), "claims", _CLAIMS)

    counts = []
    for name, (key, owner) in TABLES.items():
        rows, ids = tables[name], claims.where(F.col("table_name") == owner).select(F.col("row_id").alias(key), "student_id")
        write_batch(rows.join(ids.select(key), key, "left_anti").select(*rows.columns), f"{store}/{name}", run)
        counts.append(rows.select(key).join(ids, key).groupBy("student_id").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_erased")))
    proof = stored(reduce(DataFrame.unionByName, counts), "proof", _PROOF)
    return Erasure(proof, [left for name in TABLES for left in remove_before(spark, f"{store}/{name}", run)])

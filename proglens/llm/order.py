"""Numbering rows of a distributed table in order, without a window over a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proglens.llm.scratch import Scratch

# monotonically_increasing_id: the partition in the upper bits, the row's place in it in the lower 33.
_PLACE_BITS = 33


def number_rows(df: DataFrame, group: str, order: list[str], out: str, scratch: Scratch) -> DataFrame:
    """Add `out`, replacing a column of that name: the row's place (from 0) in its group, sorted by `order`.

    Rows are range-partitioned on group and order together, so a group with a
    third of all rows spreads over many tasks. The sorted rows are stored once;
    the places then need one count per partition and group. `group` must not
    be null. Rows equal in `order` are numbered in any order.
    """
    ranged = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    stored = scratch.store(ranged.withColumn("_at", F.monotonically_increasing_id()), f"numbered-{out}") \
        .withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    runs = stored.groupBy("_part", group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_part", group, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return stored.join(runs, ["_part", group]).withColumn(out, F.col("_at") + F.col("_shift")) \
        .select(*[c for c in df.columns if c != out], out)

"""Distributed prefix scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proglens.sources.store import cut_lineage

# Parts into which a group is split for numbering.
SALTS = 64
# monotonically_increasing_id: the partition in the upper bits, the row's place in it in the lower 33.
_PLACE_BITS = 33


def max_before(df: DataFrame, order: str, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add `out`: the greatest `value` over rows with a strictly smaller `order` (null if none).

    Two-level scan: rows are range-partitioned on `order`; per-bucket maxima
    (one row per bucket) give each bucket the maximum of all earlier buckets,
    and a window inside each bucket adds the running maximum. No task sorts
    more than one bucket. Without `buckets`, Spark's shuffle settings decide
    their number.
    """
    per_key = df.groupBy(order).agg(F.max(value).alias("_key_max"))
    ranged = per_key.repartitionByRange(buckets, order) if buckets else per_key.repartitionByRange(order)
    # Stored, since the bounds are sampled anew each time rows are partitioned and both uses must agree.
    ranged = cut_lineage(ranged.withColumn("_bucket", F.spark_partition_id()))
    bounds = ranged.groupBy("_bucket").agg(F.max("_key_max").alias("_bucket_max"))
    earlier = bounds.select("_bucket", F.max("_bucket_max").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before_bucket"))
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_inside", F.max("_key_max").over(inside)) \
        .join(F.broadcast(earlier), "_bucket") \
        .select(order, F.greatest("_inside", "_before_bucket").alias(out))
    # A row per value of `order` grows with the table, so it is never broadcast.
    return df.join(scanned.hint("merge"), order)


def number_within(df: DataFrame, group: Sequence[str], key: str, out: str) -> DataFrame:
    """Add `out`: gapless places from 0 in each group, in an order that a hash of the unique `key` fixes.

    A group is numbered in `SALTS` parts, each shifted by the rows of those
    before it, so a hot group is spread over as many tasks. `group` must not be null.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(SALTS)))
    earlier = Window.partitionBy(*group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = salted.groupBy(*group, "_salt").agg(F.count(F.lit(1)).alias("_rows")) \
        .select(*group, "_salt", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(F.xxhash64(key), key))
    return salted.withColumn("_inside", inside).join(shifts, [*group, "_salt"]) \
        .select(*df.columns, (F.col("_shift") + F.col("_inside") - 1).alias(out))


def number_sorted(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Add `out`: the gapless place from 0 of each row in the whole table, sorted by `order`.

    Ranges are sorted and stored side by side; only their sizes, a row per partition, meet in one task.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    stored = cut_lineage(ranged).withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first")) \
        .select("_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return stored.join(F.broadcast(shifts), "_part").select(*df.columns, (F.col("_at") + F.col("_shift")).alias(out))

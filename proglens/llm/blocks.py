"""Comparing the rows that share a bucket, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one bucket on each side of a block, and their bytes where these are known.
BLOCK_ROWS, BLOCK_BYTES = 1000, 32_000_000


def deal_blocks(rows: DataFrame, bucket: str, key: str, size: Column | None = None) -> DataFrame:
    """Bring together the rows of each bucket with two rows or more, sorted by block.

    A large bucket (in rows, or in bytes if `size` gives those of a row) is cut
    into parts by a hash of `key`, and each two parts meet in a block of their
    own, so no task holds a whole hot bucket. Adds
    _part, _low and _high: a block (_low, _high) holds the parts of these numbers.
    """
    full = F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum(F.lit(0) if size is None else size) / BLOCK_BYTES)
    parts = rows.groupBy(bucket).agg(F.ceil(full).cast("int").alias("_parts"),
                                     F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows")
    own = F.pmod(F.xxhash64(key), F.col("_parts")).cast("int")
    return rows.join(parts, bucket).withColumn("_part", own) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))) \
        .select(*rows.columns, "_part", F.least("_part", "_other").alias("_low"), F.greatest("_part", "_other").alias("_high")) \
        .repartition(bucket, "_low", "_high").sortWithinPartitions(bucket, "_low", "_high")


def read_blocks(batches: Iterator[pa.RecordBatch], bucket: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Each block of a dealt partition, with a mask of the row pairs (i < j) to compare in it."""
    def ready(pieces: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(pieces)
        part = table["_part"].to_numpy()
        pairs = np.triu(np.ones((len(part), len(part)), bool), 1)
        if table["_low"][0].as_py() != table["_high"][0].as_py():
            pairs &= part[:, None] != part[None, :]
        return table, pairs

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy() for c in (bucket, "_low", "_high")], axis=1)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        for a, b in zip(starts, np.r_[starts[1:], len(keys)], strict=True):
            if held and tuple(keys[a]) != last:
                yield ready(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(keys[a])
    if held:
        yield ready(held)

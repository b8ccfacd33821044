"""Choosing one row per key.

Picks are hash aggregations (`max_by` over a struct ordering key) rather than
window ranks: Spark combines map-side before the shuffle, so exact repeats and
re-deliveries shrink the data before it crosses the network, and no task ever
sorts a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             columns: Sequence[str] | None = None) -> DataFrame:
    """One row per `keys`: the row whose `order` struct is greatest.

    `order` is compared field by field; null fields sort lowest. Make the
    order total (end it with a unique id) so the pick is deterministic.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    picked = F.max_by(F.struct(*columns), F.struct(*order)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_picked")[c].alias(c) for c in columns])


def pick_min(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             columns: Sequence[str] | None = None) -> DataFrame:
    """One row per `keys`: the row whose `order` struct is smallest."""
    columns = [c for c in (columns or df.columns) if c not in keys]
    picked = F.min_by(F.struct(*columns), F.struct(*order)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_picked")[c].alias(c) for c in columns])


def first_copy(results: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per result_id: the copy that arrived first (earliest loaded_at).

    Rows equal in result_id and loaded_at are copies of each other, so the
    pick is unique up to identical rows.
    """
    columns = list(columns or results.columns)
    if "loaded_at" not in columns:
        columns.append("loaded_at")
    return pick_min(results, ["result_id"], [F.col("loaded_at")], columns)


def latest_version(updates: DataFrame, keys=("student_id",), columns=None,
                   skip_deletes: bool = False) -> DataFrame:
    """Latest change-feed row per student by updated_at, then update_id.

    With `skip_deletes`, delete rows are ignored, so the result is the last
    known image of the student's attributes.
    """
    if skip_deletes:
        updates = updates.where(F.upper(F.trim("op")) != "D")
    return pick_max(updates, list(keys), [F.col("updated_at"), F.col("update_id")], columns)

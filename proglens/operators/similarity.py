"""Exact edit-distance joins by partition-based candidate generation.

Two strings within `k` edits of each other share one of the k + 1 even
segments of either string, found in the other at a shift of at most k: the k
edits touch at most k segments, so one survives intact (the pigeonhole
argument of PassJoin, Li et al., VLDB 2011). Every distinct string indexes its
own k + 1 segments; every distinct string probes the substrings that could
equal a segment of a string up to k shorter or longer, at the positions that
segment can take. Strings meet only when they share such a segment, so a join
never pairs all strings of a group, copies of a string are collapsed before
the join, and every candidate is verified with the exact distance.

Both sides grow with the data (the probe side by about 19 rows per string
for k = 2), so the candidate join is a sort-merge join: a broadcast sized
from the strings before the explode would underestimate the probe side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, i: Column, parts: int) -> tuple[Column, Column]:
    """Start (0-based) and size of segment i when a string of `length` is cut into `parts` even pieces.

    The first parts - length % parts pieces are one shorter than the rest.
    """
    base = (length / parts).cast("int")
    longer_from = F.lit(parts) - length % parts
    start = i * base + F.greatest(F.lit(0), i - longer_from)
    size = base + (i >= longer_from).cast("int")
    return start, size


def probe_shifts(k: int) -> list[tuple[int, int, int]]:
    """(length offset, segment, shift) triples a string probes with, for at most k edits.

    A string probing indexed strings `dl` characters longer looks for segment
    i at its start shifted by s. Segment i can be the intact one only when at
    most i edits fall before it and at most k - i after it, so s lies within i
    of the segment start and within k - i of the end-aligned position (the
    position-aware window of PassJoin).
    """
    out = []
    for dl in range(-k, k + 1):
        delta = -dl
        for i in range(k + 1):
            lo, hi = max(-i, delta - (k - i)), min(i, delta + (k - i))
            out.extend((dl, i, s) for s in range(lo, hi + 1))
    return out


def within_edits(df: DataFrame, group: Sequence[str], text: str, max_edits: int) -> DataFrame:
    """Pairs of distinct `text` values of one group that are at most `max_edits` edits apart.

    Output: the group columns, text_a < text_b, and edit_distance (Levenshtein,
    counted in characters). Null texts take no part.
    """
    group = list(group)
    k = max_edits
    parts = k + 1
    values = df.where(F.col(text).isNotNull()).select(*group, F.col(text).alias("_t")).distinct() \
        .withColumn("_len", F.length("_t"))

    index = values.select(*group, "_t", "_len", F.explode(F.array(*[F.lit(i) for i in range(parts)])).alias("_i"))
    start, size = _segment(F.col("_len"), F.col("_i"), parts)
    index = index.select(*group, F.col("_t").alias("_a"), F.col("_len").alias("_L"), "_i",
                         F.col("_t").substr(start + 1, size).alias("_seg"))

    shifts = [F.struct(F.lit(dl).alias("dl"), F.lit(i).alias("i"), F.lit(s).alias("s"))
              for dl, i, s in probe_shifts(k)]
    probe = values.select(*group, "_t", "_len", F.explode(F.array(*shifts)).alias("_p"))
    probe = probe.select(*group, "_t", "_len", (F.col("_len") + F.col("_p.dl")).alias("_L"),
                         F.col("_p.i").alias("_i"), F.col("_p.s").alias("_s")).where(F.col("_L") >= 0)
    start, size = _segment(F.col("_L"), F.col("_i"), parts)
    at = start + F.col("_s")
    probe = probe.where((at >= 0) & (at + size <= F.col("_len"))).select(
        *group, F.col("_t").alias("_b"), "_L", "_i", F.col("_t").substr(at + 1, size).alias("_seg"))

    cand = index.hint("merge").join(probe, [*group, "_L", "_i", "_seg"]).where(F.col("_a") != F.col("_b")).select(
        *group, F.least("_a", "_b").alias("text_a"), F.greatest("_a", "_b").alias("text_b")).distinct()
    dist = F.levenshtein("text_a", "text_b", k)
    return cand.withColumn("edit_distance", dist).where(F.col("edit_distance") >= 0)

"""Shards of near-equal size in bytes, by histogram sort."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proglens.llm.order import number_rows
from proglens.llm.scratch import Scratch

_LAST = 2**63 - 1
# Candidate boundaries that one round takes from each stretch of keys still in question.
PROBES = 15


def _below(cuts: list[tuple[int, int]], major: str, minor: str) -> Column:
    """How many of the sorted cuts lie below the row's key; a cut lies just behind its own key."""
    if not cuts:
        return F.lit(0)
    table = F.array(*[F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in cuts])
    return F.size(F.filter(table, lambda c: (c["a"] < F.col(major)) | ((c["a"] == F.col(major)) & (c["b"] < F.col(minor)))))


def find_splitters(keys: DataFrame, major: str, minor: str, size: str, shards: int, tolerance: float,
                   together: float) -> list[tuple[int, int]]:
    """The `shards` - 1 sorted keys behind which the table is cut.

    Each round counts the exact bytes between all candidate keys, in one
    distributed aggregation, and takes new candidates (quantiles) from the
    stretches that still hold a boundary, until each boundary is within
    `tolerance` of a shard. Rows equal in `major` stay together where that
    moves the boundary by no more than `together` of a shard; else the cut goes
    through them, by `minor`. The driver holds a few hundred numbers.
    """
    probes: list[tuple[int, int]] = []
    found: dict[int, tuple[int, int]] = {}
    steps = [i / (PROBES + 1) for i in range(1, PROBES + 1)]
    while len(found) < shards - 1:
        stretches = {r["at"]: r for r in keys.groupBy(_below(probes, major, minor).alias("at")).agg(
            F.sum(size).alias("bytes"), F.min(major).alias("low"), F.max(major).alias("high"),
            F.min(minor).alias("first"), F.max(minor).alias("final"),
            F.percentile_approx(major, steps, 1000).alias("majors"),
            F.percentile_approx(minor, steps, 1000).alias("minors")).collect()}
        upto, total = [], 0
        for i in range(len(probes) + 1):
            total += stretches[i]["bytes"] if i in stretches else 0
            upto.append(total)   # bytes up to probe i; the last entry is the whole table
        following: set[tuple[int, int]] = set()
        for j in range(1, shards):
            if j in found:
                continue
            target = total * j / shards
            i = min(bisect_left(upto, target), len(probes))
            here = stretches.get(i)
            ends = [(abs(upto[k] - target), probes[k]) for k in (i - 1, i) if 0 <= k < len(probes)]
            if ends and min(ends)[0] <= tolerance * total / shards:
                found[j] = min(ends)[1]
                continue
            one = here is not None and here["low"] == here["high"]
            if here is None or one and (here["first"] == here["final"] or ends and min(ends)[0] <= together * total / shards):
                found[j] = min(ends)[1] if ends else (_LAST, _LAST)
                continue
            following |= {p for _, p in ends}
            if one:
                following |= {(here["low"], m) for m in [here["first"], *here["minors"]] if m < here["final"]}
            else:
                following |= {(m, _LAST) for m in [here["low"], *here["majors"]] if m < here["high"]}
        probes = sorted(following)
    return sorted(found.values())


def shard_by_bytes(rows: DataFrame, major: str, minor: str, size: str, shards: int = 16,
                   tolerance: float = 0.01, together: float = 0.05) -> DataFrame:
    """Deal all rows to `shards` shards of near-equal total `size`; adds shard (from 0) and slot (gapless, from 0).

    Columns of these two names are replaced.

    Shards are consecutive stretches of the order by (`major`, `minor`), two
    non-null long columns. Each boundary is off by at most `tolerance` of a
    shard, by `together` to keep rows of one `major` in one shard, or by the
    row that lies on it if that is larger. With fewer rows than shards some shards stay empty; an empty table
    stays empty. After the boundaries stand, rows move in a single exchange.
    """
    scratch = Scratch(rows.sparkSession, "shards")
    keys = scratch.store(rows.select(major, minor, size), "keys")
    cuts = find_splitters(keys, major, minor, size, shards, tolerance, together)
    dealt = rows.withColumn("shard", _below(cuts, major, minor))
    result = number_rows(dealt, "shard", [major, minor], "slot", scratch)
    scratch.drop("keys")
    return result

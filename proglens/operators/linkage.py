"""Finding records of the same person without labels: match weights learned by expectation maximization."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proglens.operators.scan import number_sorted
from proglens.sources.store import cut_lineage

# Outcomes of comparing one field of two records.
DIFFERENT, CLOSE, EQUAL, UNKNOWN = range(4)
# How often each known outcome is expected between records of one person before anything is learned.
START = (0.05, 0.1, 0.85)
STEPS = 500
# Sorted records that are compared with each other in one group.
BLOCK = 2_048

Closeness = Callable[[Column, Column], Column]


def few_edits(a: Column, b: Column) -> Column:
    """One edit between short names, two between names of six characters or more."""
    return F.levenshtein(a, b) <= F.when(F.least(F.length(a), F.length(b)) >= 6, 2).otherwise(1)


def mistyped_date(a: Column, b: Column) -> Column:
    """One wrong digit, or day and month swapped."""
    swapped = (F.year(a) == F.year(b)) & (F.month(a) == F.dayofmonth(b)) & (F.dayofmonth(a) == F.month(b))
    return swapped | (F.levenshtein(a.cast("string"), b.cast("string")) <= 1)


@dataclass(frozen=True)
class Weights:
    """Per field and known outcome, its probability for one person (`same`) and for two (`other`); and the odds of any pair."""
    same: np.ndarray
    other: np.ndarray
    odds: float

    @property
    def evidence(self) -> np.ndarray:
        """Bits for a match per field and outcome; an unknown value says nothing."""
        return np.pad(np.log2(self.same / self.other), ((0, 0), (0, 1)))


def _shares(patterns: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    totals = np.array([np.bincount(field, counts, UNKNOWN + 1)[:UNKNOWN] for field in patterns.T]) + prior
    return totals / totals.sum(axis=1, keepdims=True)


def learn_weights(patterns: np.ndarray, candidates: np.ndarray, by_chance: np.ndarray, n_records: int) -> Weights:
    """Fit the model of Fellegi and Sunter to how often each pattern of outcomes occurs among candidates and among random pairs.

    Candidates were chosen because they agree, so they can't tell how often
    strangers do; the random pairs tell. Pairs that are no candidates count as strangers.
    """
    n_pairs = max(n_records * (n_records - 1) / 2, 1)
    fields = np.arange(patterns.shape[1])
    weights = Weights(np.tile(START, (len(fields), 1)), _shares(patterns, by_chance, np.full(UNKNOWN, 0.5)), 1 / n_pairs)
    for _ in range(STEPS):
        matches = candidates / (1 + np.exp2(-weights.evidence[fields, patterns].sum(axis=1)) / weights.odds)
        weights, before = Weights(_shares(patterns, matches, np.array(START)), weights.other, (matches.sum() + 0.5) / (n_pairs + 1)), weights
        if np.abs(weights.same - before.same).max() < 1e-9 and abs(weights.odds / before.odds - 1) < 1e-9:
            break
    return weights


def _digits(fields: Mapping[str, Closeness | None]) -> list[int]:
    """What one unit of each field's outcome adds to a pattern."""
    return [4 ** i for i in reversed(range(len(fields)))]


def _neighbours(records: DataFrame, key: str, fields: Mapping[str, Closeness | None], orders: Sequence[Sequence[str]], window: int) -> DataFrame:
    """Outcomes of records at most `window` places apart in any of the orders, or in a random one (by_chance).

    `pattern` has the outcomes as digits to base 4, the first field leading. Each order is cut into
    blocks; only the first `window` records of a block are sent twice, as guests of the block before.
    """
    keys = [F.xxhash64(key).cast("string"), *[F.concat_ws("\x01", *[F.col(c).cast("string") for c in order]) for order in orders]]
    placed = number_sorted(records.select(F.col(key).alias("id"), F.struct(*fields).alias("record"), F.posexplode(F.array(*keys)).alias("order", "text")),
                           ["order", "text", "id"], "place").drop("text")
    size = max(BLOCK, window)
    home = F.expr(f"place div {size}")
    blocks = placed.select("order", "place", F.struct("id", "record").alias("a"), F.explode(
        F.sequence(home - (F.col("place") % size < window).cast("long"), home)).alias("block"))
    inside = Window.partitionBy("order", "block").orderBy("place")
    met = blocks.withColumn("ahead", F.array(*[F.lead("a", step + 1).over(inside) for step in range(window)])) \
        .where(F.col("block") == home).select("order", "a", F.explode("ahead").alias("b")).where(F.col("b").isNotNull())

    def outcome(name: str, close: Closeness | None) -> Column:
        a, b = F.col("a.record")[name], F.col("b.record")[name]
        return F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL).when(close(a, b) if close else F.lit(False), CLOSE).otherwise(DIFFERENT)

    pattern = sum(outcome(*field).cast("long") * digit for field, digit in zip(fields.items(), _digits(fields)))
    return met.select(
        F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b"), (F.col("order") == 0).alias("by_chance"),
        pattern.alias("pattern")).distinct()


def link_records(records: DataFrame, key: str, fields: Mapping[str, Closeness | None], orders: Sequence[Sequence[str]],
                 window: int = 4, least: float = 0.5) -> tuple[DataFrame, Weights]:
    """Pairs of keys (id_a < id_b) that are one person with a probability of `least` or more, and the weights behind them.

    `records` has one row per key. `fields` says for each compared column when two
    unequal values are close (None: never); fields should be unrelated among
    strangers. Pairs carry match_weight, the evidence in bits, and probability.

    Candidates are sorted neighbours (Hernandez and Stolfo, 1995): the table is sorted by each
    of `orders`, and every record meets the next `window` ones. A typo that parts two
    records in one order leaves them together in another. The work is linear,
    also where very many records are alike; such a group comes out as a chain
    of links. The driver holds a count per pattern, at most 4 ** len(fields).
    """
    pairs = cut_lineage(_neighbours(records, key, fields, orders, window))
    counts = sorted(pairs.groupBy("pattern").agg(F.count_if(~F.col("by_chance")), F.count_if("by_chance")).collect())
    weights = learn_weights(np.array([r[0] for r in counts], int).reshape(-1, 1) // _digits(fields) % 4, np.array([r[1] for r in counts], float),
                            np.array([r[2] for r in counts], float), records.count())
    bits = sum(F.get(F.array(*map(F.lit, row)), F.expr(f"int(pattern div {digit} % 4)"))
               for digit, row in zip(_digits(fields), weights.evidence.tolist()))
    links = pairs.where("NOT by_chance").select("id_a", "id_b", bits.alias("match_weight")) \
        .withColumn("probability", 1 / (1 + F.pow(2, -F.col("match_weight")) / float(weights.odds)))
    return links.where(F.col("probability") >= least), weights

"""Near-duplicate embeddings, found by spherical-cap filters and verified by cosine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.llm.blocks import deal_blocks, read_blocks
from proglens.llm.components import connected_components
from proglens.llm.scratch import Scratch

# Filters that a vector passes, and vectors of one label that meet in a filter by chance.
FILTERS, MEETING = 20, 8


@lru_cache(maxsize=16)
def _code(dimensions: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A product code: a filter is one unit vector for each half of the (shuffled) coordinates."""
    random = np.random.default_rng([dimensions, words])
    order, half = random.permutation(dimensions), (dimensions + 1) // 2
    halves = [random.standard_normal((words, n)) for n in (half, dimensions - half)]
    return order, *(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves)


def passed_filters(vector: np.ndarray, words: int) -> np.ndarray:
    """Numbers of the filters whose direction a unit vector exceeds its threshold in.

    The threshold is the vector's own: `FILTERS` of the words * words filters reach it.
    """
    order, left, right = _code(len(vector), words)
    moved = vector[order]
    first, second = left @ moved[:left.shape[1]], right @ moved[left.shape[1]:]
    # A filter among the best joins two words that are among the best of their half.
    i, j = (np.argsort(-x)[:FILTERS] for x in (first, second))
    sums = (first[i][:, None] + second[j][None, :]).ravel()
    best = np.argpartition(-sums, FILTERS - 1)[:FILTERS]
    return i[best // len(j)] * words + j[best % len(j)]


def _prepare(key: str):
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, prints = [], []
            for vector, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                values = np.array([] if vector is None or label is None or None in vector else vector, np.float64) + 0.0
                good = len(values) > 0 and np.isfinite(values).all() and values.any()
                vectors.append(values.tobytes() if good else None)
                prints.append(xxhash.xxh3_128_digest(repr(label).encode() + b"\0" + vectors[-1]) if good else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(vectors, pa.binary()), pa.array(prints, pa.binary())],
                                             [key, "label", "vector", "print"])
    return prepare


def _unit(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.float64)
    values = values / np.abs(values).max()
    return values / np.sqrt(values @ values)


def _decode(words: int):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            caps = []
            for label, vector in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                seed = xxhash.xxh3_64_intdigest(f"{label!r} {len(vector)}")
                numbers = passed_filters(_unit(vector), words).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
                caps.append(np.sort(numbers.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(caps, pa.list_(pa.int64()))],
                                             ["node", "copies", "vector", "caps"])
    return decode


def _link(cosine: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, pairs in read_blocks(batches, "cap"):
            nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
            units = np.stack([_unit(v) for v in table["vector"].to_pylist()])
            close = pairs & (units @ units.T >= cosine)
            if not close.any():
                continue
            # A pair counts in the lowest filter that both pass, and in no other.
            caps = [np.asarray(c) for c in table["caps"].to_pylist()]
            cap, every = table["cap"][0].as_py(), np.concatenate(caps)
            lower, found = np.unique(every[every < cap], return_counts=True)
            lower = lower[found > 1]
            if len(lower):
                inside = np.stack([np.isin(lower, c, assume_unique=True) for c in caps]).astype(np.float32)
                close &= inside @ inside.T == 0
            close |= close.T
            linked = np.flatnonzero(close.any(axis=1))
            if not len(linked):
                continue
            close, nodes, copies = close[np.ix_(linked, linked)], nodes[linked], copies[linked]
            lowest = nodes.copy()
            while True:
                spread = np.minimum(lowest, np.where(close, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (spread == lowest).all():
                    break
                lowest = spread
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(close @ copies), pa.array(lowest)], ["a", "n", "b"])
    return link


def near_vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                       cosine: float = 0.98) -> DataFrame:
    """Return key, n_links, component_id (smallest key reachable by links) and kept for every row.

    Rows are linked if their labels are equal and their cosine, in double
    precision, is `cosine` or more. Null labels and vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, and
    neither do vectors of different length. `key` is a unique, non-null long.

    Equal vectors are folded into one that carries their number. Each vector
    then goes to the filters (directions) it points along, vectors meet where they
    pass the same filter, and every such pair is verified. Filters grow in
    number with the largest label, so that few vectors meet by chance. Two
    vectors at the threshold miss each other once in many thousand times.
    Links are counted in place; large groups never become pairs.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    kind = vectors.schema[label].dataType.simpleString()
    ready = scratch.store(vectors.select(key, vector, label).mapInArrow(
        _prepare(key), f"`{key}` long, label {kind}, vector binary, print binary"), "vectors")
    equal = ready.where("print IS NOT NULL").groupBy("print").agg(F.min(key).alias("node"), F.count(F.lit(1)).alias("copies"))
    first = ready.withColumnRenamed(key, "node").join(equal, ["print", "node"]).select("node", "copies", "label", "vector")
    largest = first.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    words = max(16, ceil(sqrt(FILTERS * max(largest, 100) / MEETING)))
    passed = first.mapInArrow(_decode(words), "node long, copies long, vector binary, caps array<long>")
    met = deal_blocks(scratch.store(passed.withColumn("cap", F.explode("caps")), "filters"), "cap", "node")
    links = scratch.store(met.mapInArrow(_link(cosine), "a long, n long, b long"), "links")
    groups = connected_components(links, scratch)

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    known = equal.join(counts, "node", "left").join(groups, "node", "left").select(
        "print", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("_links"), F.coalesce("component", "node").alias("_group"))
    group = F.coalesce("_group", key)
    return ready.select(key, "print").join(known, "print", "left").select(
        key, F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), (group == F.col(key)).alias("kept"))

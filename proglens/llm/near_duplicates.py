"""Groups of near-duplicate texts: MinHash banding, verified on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.llm.blocks import deal_blocks, read_blocks
from proglens.llm.components import connected_components
from proglens.llm.scratch import Scratch
from proglens.llm.words import SPACED, mixed, utf8, word_hashes

# A pair at similarity 0.8 shares none of the bands once in 50,000 times; unrelated texts hardly ever share one.
BANDS, ROWS = 36, 6
# Signatures estimate similarity within 0.03 (one standard error); pairs this far below the threshold are not read in full.
SLACK = 0.13
# Comparisons with one text that are made in one place.
FOLLOWERS = 500

_random = np.random.default_rng(20240607)
_FACTORS = _random.integers(0, 2**63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, (BANDS * ROWS, 1), np.uint64)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of `size` consecutive words; a shorter text is one shingle, one without words none."""
    words = word_hashes(text, SPACED)
    size = max(1, min(size, len(words)))
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = mixed(total + words[i:len(words) - size + 1 + i] + np.uint64(i + 1))
    return np.unique(total)


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each universal hash function."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(items), 1000):
        low = np.minimum(low, (items[None, at:at + 1000] * _FACTORS + _OFFSETS).min(axis=1))
    return low


def _signatures(size: int, key: str):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, bands, bits = [], [], [], []
            for value in utf8(batch.column(1)):
                items = shingles(value, size)
                counts.append(len(items))
                prints.append(xxhash.xxh3_128_digest(items.tobytes()))
                low = minima(items) >> np.uint64(16)
                band = np.arange(BANDS, dtype=np.uint64)
                for row in low.reshape(BANDS, ROWS).T:
                    band = mixed(band + row)
                bands.append(band.view(np.int64))
                bits.append(low.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())], [key, "n", "print", "bands", "bits"])
    return sign


def _full_sets(size: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [shingles(value, size).tobytes() for value in utf8(batch.column(1))], pa.binary())], ["node", "items"])
    return build


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    place = np.searchsorted(a, b)
    both = int((a[np.minimum(place, len(a) - 1)] == b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose full sets reach the similarity.

    The set of a is read once for a run of its partners. Partners of a text
    that has many are dealt to several runs.
    """
    runs = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / FOLLOWERS).alias("runs"))
    dealt = pairs.join(runs, "a").select("a", F.pmod(F.xxhash64("b"), F.col("runs")).alias("run"), "b")
    followers = dealt.join(sets.withColumnRenamed("node", "b"), "b").select("a", "run", "b", "items")
    leaders = runs.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("runs") - 1)).alias("run")) \
        .join(sets.withColumnRenamed("node", "a"), "a").select("a", "run", F.lit(None).cast("long").alias("b"), "items")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for a, b, items in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
                own = np.frombuffer(items.as_py(), np.uint64)
                if b is None:
                    leader = own
                    continue
                if _similar(leader, own, percent):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    # Nulls sort first, so each run starts with the set of a.
    return followers.unionByName(leaders).repartition("a", "run").sortWithinPartitions("a", "run", "b") \
        .mapInArrow(compare, "a long, b long")


def _links_across(percent: int):
    """Links between the groups that meet in a block, as many as it takes to join those that belong together."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, pairs in read_blocks(batches, "band"):
            groups, nodes = table["component"].to_numpy().copy(), table["node"].to_numpy()
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(len(nodes), -1)
            sets = [np.frombuffer(x, np.uint64) for x in table["items"].to_pylist()]
            links = []
            for i in range(len(nodes) - 1):
                others = np.flatnonzero(pairs[i] & (groups != groups[i]))
                alike = (bits[others] == bits[i]).mean(axis=1)
                for at in np.argsort(-alike):
                    j = others[at]
                    if alike[at] < percent / 100 - SLACK:
                        break
                    if groups[i] != groups[j] and _similar(sets[i], sets[j], percent):
                        links.append((nodes[i], nodes[j]))
                        groups[groups == groups[j]] = groups[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])
    return compare


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Return key, n_shingles, component_id (smallest key of the group) and kept (first of its group) per document.

    Two texts are linked if their sets of `words`-word shingles have a Jaccard
    similarity of `percent` or more; a group is all that links connect. Words are
    runs without ASCII white space, A-Z lower-cased. A text with fewer words is
    one shingle. Texts without words, null included, are each their own group.
    `key` is a unique, non-null long.

    Equal sets are folded into one. Sets that share a band are first compared
    with the smallest key they share one with. Where a band still holds several
    groups afterwards, all pairs across these groups are compared by signature
    and then in full, in blocks that return only the links that join groups.
    Every link is confirmed on the full sets.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    signed = scratch.store(docs.select(key, text).mapInArrow(
        _signatures(words, key), f"`{key}` long, n long, print binary, bands array<long>, bits binary"), "signatures")
    equal = signed.where("n > 0").groupBy("print").agg(F.min(key).alias("node"))
    first = signed.join(equal, (signed["print"] == equal["print"]) & (signed[key] == equal["node"]), "left_semi")

    banded = first.select(F.col(key).alias("node"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    shared = scratch.store(banded.join(leaders.drop("last"), "band"), "shared")
    sets = scratch.store(docs.select(F.col(key).alias("node"), text).join(shared.select("node").distinct(), "node", "left_semi")
                         .select("node", text).mapInArrow(_full_sets(words), "node long, items binary"), "sets")

    stars = shared.groupBy(F.col("node").alias("b")).agg(F.min("leader").alias("a")).where("a < b").select("a", "b")
    links = scratch.store(_confirm(stars, sets, percent), "star-links")
    found = connected_components(links, scratch, "first")

    placed = shared.join(found, "node", "left").select("node", "band", F.coalesce("component", "node").alias("component"))
    # Bands with the same members ask the same question once.
    mixed_bands = placed.groupBy("band").agg(
        F.min("component").alias("_from"), F.max("component").alias("_to"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("_members")).where("_from < _to") \
        .groupBy("_members").agg(F.min("band").alias("band")).select("band")
    questions = placed.join(mixed_bands, "band", "left_semi") \
        .join(first.select(F.col(key).alias("node"), "bits"), "node").join(sets, "node")
    more = deal_blocks(questions, "band", "node", F.length("items")).mapInArrow(_links_across(percent), "a long, b long")
    groups = connected_components(links.unionByName(more), scratch, "final")

    rows = signed.select(key, "n", "print").join(equal.withColumnRenamed("node", "_first"), "print", "left") \
        .join(groups.withColumnRenamed("node", "_first"), "_first", "left")
    group = F.coalesce("component", "_first", key)
    return rows.select(key, F.col("n").alias("n_shingles"), group.alias("component_id"), (group == F.col(key)).alias("kept"))

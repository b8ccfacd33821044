"""Finding benchmark passages in documents, by a prefix-filtered join with exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.llm.words import ALNUM, mixed, split_words, utf8

# Document words that are searched at once.
SEARCHED_WORDS = 500_000
# Benchmark text that is looked for at once; a larger benchmark takes several passes.
BLOCK_BYTES = 8_000_000


def _ids(text: bytes, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Number of each word in the benchmark's vocabulary; 0 for all others."""
    return np.concatenate([np.fromiter(map(vocabulary.get, words, repeat(0)), np.int32, len(words))
                           for words in split_words(text, ALNUM)])


class _Windows:
    """All windows of one block of items, filed under their rarest word.

    A document can hold a window only where it holds that word (the prefix in
    the order of rarity), and only if the window fits around it.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], counts: np.ndarray, length: int):
        owners: dict[bytes, set[str]] = {}
        for item, ids in items:
            for at in range(max(1, len(ids) - length + 1)):
                owners.setdefault(ids[at:at + length].tobytes(), set()).update([item] if item is not None else [])
        # Window length, place of the rarest word, which words are the rarest, first and last of one, hashes, windows, owners.
        self.groups = []
        filed: dict[tuple[int, int], list[bytes]] = {}
        for window in owners:
            ids = np.frombuffer(window, np.int32)
            filed.setdefault((len(ids), int(np.argmin(counts[ids]))), []).append(window)
        for (size, place), windows in filed.items():
            table = np.stack([np.frombuffer(w, np.int32) for w in windows])
            hashes = self._hash(table)
            order = np.argsort(hashes)
            roles = np.zeros((3, len(counts)), bool)
            for role, column in zip(roles, (place, 0, size - 1), strict=True):
                role[table[:, column]] = True
            self.groups.append((size, place, roles, hashes[order], table[order], [sorted(owners[windows[i]]) for i in order]))
        self.opens = np.zeros(len(counts), bool)
        for group in self.groups:
            self.opens |= group[2][0]

    @staticmethod
    def _hash(table: np.ndarray) -> np.ndarray:
        total = np.zeros(len(table), np.uint64)
        for column in table.T:
            total = mixed(total * np.uint64(3) + column.astype(np.uint64))
        return total

    def find(self, texts: list[np.ndarray]) -> tuple[list[list[dict]], list[list[str]]]:
        """For each text the merged spans of words inside occurring windows, and the items these come from."""
        # An unknown word between texts keeps windows from crossing over.
        ids = np.concatenate([x for text in texts for x in (text, np.zeros(1, np.int32))])
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        anchors = np.flatnonzero(self.opens[ids])
        covered, items = [np.empty((0, 2), np.int64)], [set() for _ in texts]
        for size, place, (rarest, first, last), hashes, table, owners in self.groups:
            starts = anchors[rarest[ids[anchors]]] - place
            starts = starts[(starts >= 0) & (starts <= len(ids) - size)]
            starts = starts[first[ids[starts]] & last[ids[starts + size - 1]]]
            for some in np.array_split(starts, len(starts) // 500_000 + 1):
                words = ids[some[:, None] + np.arange(size)]
                own = self._hash(words)
                at = np.searchsorted(hashes, own)
                at[at == len(hashes)] = 0
                hit = (hashes[at] == own) & (table[at] == words).all(axis=1)
                covered.append(np.stack([some[hit], some[hit] + size], axis=1))
                where = np.searchsorted(begins, some[hit], side="right") - 1
                for text, window in np.unique(np.stack([where, at[hit]], axis=1), axis=0).tolist():
                    items[text].update(owners[window])
        spans: list[list[dict]] = [[] for _ in texts]
        found = np.concatenate(covered)
        if len(found):
            found = found[np.argsort(found[:, 0], kind="stable")]
            ends = np.maximum.accumulate(found[:, 1])
            new = np.flatnonzero(np.r_[True, found[1:, 0] > ends[:-1]])
            start, end = found[new, 0], ends[np.r_[new[1:] - 1, len(found) - 1]]
            text = np.searchsorted(begins, start, side="right") - 1
            for i, a, b in zip(text.tolist(), (start - begins[text]).tolist(), (end - begins[text]).tolist(), strict=True):
                spans[i].append({"start": a, "end": b})
        return spans, [sorted(x) for x in items]


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", length: int = 10, by_chance: float | None = None) -> DataFrame:
    """Return key, n_words, spans (start and end word of each covered stretch) and items (ids as strings) per document.

    Words are runs of letters a-z (A-Z lower-cased), digits and non-ASCII
    characters. A window is `length` consecutive words of an item; a shorter
    item is one window, an item without words none. Null texts have no words.
    With `by_chance`, a shorter item is looked for only if documents of the same
    words in random order would hold it fewer times than that.
    Items with a null id are looked for, but can't be named. `key` is unique;
    rows that share one are reported as one document.

    Words are ordered by how often the documents hold them. A window is looked
    up by its rarest word, then compared in full. The benchmark is taken in
    blocks of bounded size, each sent to all workers; every document meets
    every block.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("words")) \
        .where("words IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        vocabulary: dict[bytes, int] = {}
        numbered = []
        for row in rows:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for part in split_words(row["words"].encode(), ALNUM) for w in part]
            if ids:
                numbered.append((row["item"], np.array(ids, np.int32)))
        known = spark.sparkContext.broadcast(vocabulary)

        def frequencies(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(known.value) + 1, np.int64)
            for batch in batches:
                for value in utf8(batch.column(0)):
                    total += np.bincount(_ids(value, known.value), minlength=len(total))
            ids = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])], ["id", "n"])

        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for row in docs.select(text).mapInArrow(frequencies, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
            counts[row["id"]] = row["n"]
        if by_chance is not None:
            share = counts / max(counts.sum(), 1)
            numbered = [(i, ids) for i, ids in numbered if len(ids) >= length or share[ids].prod() * counts.sum() < by_chance]
        windows = spark.sparkContext.broadcast(_Windows(numbered, counts, length))

        def match(batches: Iterator[pa.RecordBatch], known=known, windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, spans, hits, texts = [], [], [], []
                for value in utf8(batch.column(1)):
                    texts.append(_ids(value, known.value))
                    sizes.append(len(texts[-1]))
                    if len(sizes) == batch.num_rows or sum(map(len, texts)) > SEARCHED_WORDS:
                        where, which = windows.value.find(texts)
                        spans += where
                        hits += which
                        texts = []
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(sizes, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(hits, pa.list_(pa.string()))], [key, "n_words", "spans", "items"])

        found.append(docs.select(key, text).mapInArrow(
            match, f"`{key}` {kind}, n_words long, spans array<struct<start: long, end: long>>, items array<string>"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy(key).agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def covered_words(spans: str = "spans"):
    """Words inside any of the sorted spans, overlaps counted once."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["upto"], s["end"]).alias("upto"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n")), lambda a: a["n"])

"""Which tokens of two tokenizers cover the same bytes, and how often they do so in the whole corpus."""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.llm.scratch import Scratch

# Characters of text that are aligned at once; longer texts are cut between two words.
PIECE = 400_000
# Pairs of ids whose counts are broadcast. Only pairs with more than this part of all links are, so there are never more.
FREQUENT = 2**18

# A single space between two other characters. Neither tokenizer has tokens that run across its start.
_GAP = re.compile(r" (?<=\S )(?=\S)")
_ENDLESS = re.compile(r"\s{5000}")
# Where byte-level tokenizers split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Mark the entries of `a` that `b` holds too; both ascend strictly and have the same last entry.

    Divide and conquer: each interval looks for a common entry near its middle,
    by bisection, and is split there. An interval without one is a leaf. All
    intervals of one depth are worked on together.
    """
    found = np.zeros(len(a), bool)
    if not len(a):
        return found
    found[-1] = True
    low, high = np.zeros(1, np.int64), np.full(1, len(a) - 1)   # entries of a; the one at `high` is common
    while len(low):
        middle = (low + high) // 2
        cut = middle.copy()
        open_ = np.arange(len(cut))
        while len(open_):   # the first common entry from the middle on
            ends = a[cut[open_]]
            near = b[np.searchsorted(b, ends)]
            open_, near = open_[near != ends], near[near != ends]
            cut[open_] = np.searchsorted(a, near)
            open_ = open_[a[cut[open_]] != near]
        open_ = np.flatnonzero(cut == high)
        cut[open_] = middle[open_] - 1
        open_ = open_[cut[open_] >= low[open_]]
        while len(open_):   # none inside: the last one before the middle
            ends = a[cut[open_]]
            at = np.searchsorted(b, ends, "right") - 1
            near = np.where(at >= 0, b[at], -1)
            open_, near = open_[near != ends], near[near != ends]
            cut[open_] = np.searchsorted(a, near, "right") - 1
            inside = cut[open_] >= low[open_]
            open_, near = open_[inside], near[inside]
            open_ = open_[a[cut[open_]] != near]
        split = cut >= low
        low, high, cut = low[split], high[split], cut[split]
        found[cut] = True
        low, high = np.stack([low, cut + 1], 1).ravel(), np.stack([cut, high], 1).ravel()
        more = low < high
        low, high = low[more], high[more]
    return found


def _byte_level() -> dict[str, int]:
    """The byte of each character of a byte-level vocabulary: printable Latin-1 stands for itself, others follow from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks(definition: dict) -> dict[bytes, int] | None:
    """The tokens of a byte-level vocabulary by merge order, if their ids follow it and nothing else changes the text."""
    model, split = definition["model"], definition.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or definition.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") \
            or not split.get("use_regex", True):
        return None
    byte, special = _byte_level(), {t["content"] for t in definition["added_tokens"]}
    vocabulary = {t: i for t, i in model["vocab"].items() if t not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if len(vocabulary) != 256 + len(merged) or any(vocabulary.get(t) != 256 + i for i, t in enumerate(merged)):
        return None
    return {bytes(byte[c] for c in t): i for t, i in vocabulary.items()}


class _Encoders:
    """Both tokenizers, and the bytes of each of their ids."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark already runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(byte_level)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        # The same tokens from the same vocabulary, four times as fast.
        ranks = _ranks(json.loads(byte_level))
        self._fast = ranks and Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=pieces)
        byte, vocabulary = _byte_level(), self._a.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of both sides for each text, empty ones if a side does not give back the text's bytes."""
        for text, b in zip(texts, self._b.encode(texts, num_threads=1), strict=True):
            own = " " + text
            # The fast library fails on endless white space.
            a = self._fast.encode_ordinary(own) if self._fast and not _ENDLESS.search(text) \
                else self._a.encode(own, add_special_tokens=False).ids
            whole = text and b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == own.encode()
            yield (a, b) if whole else ([], [])


# The tokenizers outlive a task, as long as their worker process serves the same job.
_workers: dict[str, _Encoders] = {}


def _encoders(job: str, model) -> _Encoders:
    if job not in _workers:
        _workers.clear()
        _workers[job] = _Encoders(*model.value)
    return _workers[job]


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE and (gap := _GAP.search(text, start + PIECE)):
        yield text[start:gap.start()]
        start = gap.end()
    yield text[start:]


def _together(texts: Iterator[str | None]) -> Iterator[list[str]]:
    """Neighbouring texts of about `PIECE` characters in all, or one longer text."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text or "") > PIECE:
            yield run
            run, size = [], 0
        run.append(text or "")
        size += len(text or "")
    if run:
        yield run


@dataclass
class _Aligned:
    """Neighbouring texts, side by side: ids of both tokenizers, where their groups end, and the links between them."""
    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray     # whether a token is the last of its group
    b_last: np.ndarray
    a_upto: np.ndarray     # tokens up to the end of each text
    b_upto: np.ndarray
    links: np.ndarray      # (text * ids of A + id of A) * ids of B + id of B, distinct and sorted
    times: np.ndarray


def _align(known: _Encoders, texts: list[str]) -> _Aligned:
    a_ids, b_ids = zip(*known.encode(texts), strict=True)
    a_counts, b_counts = (np.fromiter(map(len, ids), np.int64, len(texts)) for ids in (a_ids, b_ids))
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
    a_ends, b_ends = np.cumsum(known.sizes_a[a]), np.cumsum(known.sizes_b[b])
    a_last = shared_cuts(a_ends, b_ends)
    b_last = np.zeros(len(b), bool)
    b_last[np.searchsorted(b_ends, a_ends[a_last])] = True
    # Every stretch without an end inside is where two tokens overlap.
    ends = np.sort(np.concatenate([a_ends, b_ends[~b_last]]), kind="stable")
    at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    text = np.repeat(np.arange(len(texts)), a_counts)
    links, times = np.unique((text[at_a] * len(known.bytes_a) + a[at_a]) * len(known.bytes_b) + b[at_b], return_counts=True)
    return _Aligned(a, b, a_last, b_last, np.cumsum(a_counts), np.cumsum(b_counts), links, times)


def _sum(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    if len(keys) == 1:
        return keys[0], counts[0]
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(count, first) if len(first) else count


def _written(known: _Encoders, found: _Aligned) -> list[int]:
    """All ids in the order of their groups, the side and the separator behind them told by the code."""
    a_at, b_at = np.flatnonzero(found.a_last), np.flatnonzero(found.b_last)
    group_a, group_b = np.cumsum(found.a_last) - found.a_last, np.cumsum(found.b_last) - found.b_last
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    codes[np.arange(len(found.a)) + np.concatenate([[-1], b_at])[group_a] + 1] = found.a * 2 + found.a_last
    codes[np.arange(len(found.b)) + a_at[group_b] + 1] = (found.b + len(known.bytes_a)) * 2 + found.b_last
    return codes.tolist()


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text",
                     digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers cover every row's whole text, and how usual their links are in the corpus.

    A is a byte-level `tokenizers` file and reads the text behind one space; B is a
    `sentencepiece` model, which adds that space itself. Special strings in a
    text count as plain text. Returned per row, next to `key`:

    n_a, n_b      tokens of both
    groups        `a1,a2|b1;a3|b2,b3`: the ids between two byte offsets at which
                  tokens of both end. It takes several times the text's space;
                  with `digest` its SHA-256 stands here instead ('' without tokens).
    n_groups
    n_links       pairs of an A and a B token that share bytes
    count_sum     over these links, in how many rows the same two ids are linked
    n_best        links to which no other B id of the same A id is superior in that count

    Null and empty texts, and those that a tokenizer does not give back byte by byte, have
    no tokens. Rows may share a key; each counts. An empty table stays empty.

    A pair's count comes from one aggregation over the stored pairs of each row. Frequent
    pairs find theirs in a broadcast table; each other pair stands in few rows and is joined.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        model = spark.sparkContext.broadcast((a.read(), b.read()))
    job = uuid.uuid4().hex
    scratch = Scratch(spark, "alignment")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoders(job, model)
        width = len(known.bytes_b)
        names = [b"%d%c" % (i, c) for i in range(len(known.bytes_a)) for c in b",|"] + [b"%d%c" % (i, c) for i in range(width) for c in b",;"]
        for batch in batches:
            at = 0
            for texts in _together(v.as_py() for v in batch.column(1)):
                size = len(texts)
                n_a, n_b, n_groups = (np.zeros(size, np.int64) for _ in range(3))
                written: list = [hashlib.sha256() if digest else [] for _ in texts]
                links, times = [], []
                for part in ([p] for p in _pieces(texts[0])) if size == 1 else [texts]:
                    found = _align(known, part)
                    if size == 1 and part[0] and not len(found.a):   # one piece that is not given back spoils the whole text
                        n_a[:], n_b[:], n_groups[:] = 0, 0, 0
                        links, times = [found.links], [found.times]
                        break
                    codes = _written(known, found)
                    starts = np.concatenate([[0], found.a_upto + found.b_upto]).tolist()
                    for i, (start, end) in enumerate(zip(starts, starts[1:], strict=False)):
                        if end > start:
                            own = b"".join(map(names.__getitem__, codes[start:end]))[:-1]
                            own = b";" + own if n_a[i] else own
                            written[i].update(own) if digest else written[i].append(own)
                    n_a += np.diff(found.a_upto, prepend=0)
                    n_b += np.diff(found.b_upto, prepend=0)
                    n_groups += np.diff(np.concatenate([[0], np.cumsum(found.a_last)])[found.a_upto], prepend=0)
                    links.append(found.links)
                    times.append(found.times)
                link, many = _sum(links, times)
                row, pair = np.divmod(link, len(known.bytes_a) * width)
                upto = pa.array(np.searchsorted(row, np.arange(size + 1)).astype(np.int32))
                linked = pa.ListArray.from_arrays(upto, pa.StructArray.from_arrays(
                    [pa.array(pair // width), pa.array(pair % width), pa.array(many)], ["a", "b", "times"]))
                groups = [(w.hexdigest() if digest else b"".join(w).decode()) if n else "" for w, n in zip(written, n_a.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, size), *map(pa.array, (n_a, n_b, n_groups)), pa.array(groups, pa.string()), linked],
                                                 ["_key", "n_a", "n_b", "n_groups", "groups", "_links"])
                at += size

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("_key"), text).mapInArrow(
        align, f"_key {kind}, n_a long, n_b long, n_groups long, groups string, _links array<struct<a: long, b: long, times: long>>")
    rows = scratch.store(rows.withColumn("_row", F.monotonically_increasing_id()), "rows")
    links = rows.select("_row", F.inline("_links"))
    counts = scratch.store(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "counts")
    best = counts.groupBy("a").agg(F.max("n").alias("best"))   # no longer than the vocabulary
    counts = counts.join(F.broadcast(best), "a").select("a", "b", "n", (F.col("n") == F.col("best")).alias("top"))
    frequent = F.broadcast(counts.where(F.col("n") > (counts.agg(F.sum("n")).first()[0] or 0) / FREQUENT))
    rare = links.join(frequent, ["a", "b"], "left_anti")
    sums = links.join(frequent, ["a", "b"]).unionByName(rare.join(counts, ["a", "b"])).groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("top"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return rows.drop("_links").join(sums, "_row", "left").select(
        F.col("_key").alias(key), "n_a", "n_b", "n_groups",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")], "groups")

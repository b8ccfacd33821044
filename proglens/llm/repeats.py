"""Removing passages that an earlier document already holds, by a depth-limited radix sort of all suffixes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.llm.scratch import Scratch
from proglens.llm.words import mixed, utf8

# Bytes of the leading digit.
GRAM = 24
# Texts that are stored and sorted together, in bytes; longer texts stand alone.
PACK_BYTES = 8_000_000
# Suffixes that are hashed at once.
SEGMENT = 1_000_000
# Keys that one task sorts at once, in bytes, and the least number of such parts.
SORTED_BYTES, PARTS = 16_000_000, 256

_random = np.random.default_rng(50)
_BYTES = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SIGN = np.uint64(1 << 63)
_PLACE = np.uint64((1 << 24) - 1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base, and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64)))


class _Hasher:
    """Hashes of any substring of a stretch of text, each in constant time."""

    def __init__(self, text: np.ndarray, most: int):
        powers, self._inverse = _powers(most + 1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[text] * powers[:len(text)])])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start])

    def grams(self, size: int) -> np.ndarray:
        return mixed((self._sums[size:] - self._sums[:-size]) * self._inverse[:len(self._sums) - size])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    low, span = values, 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    return np.minimum(low[:len(values) - width + 1], low[width - span:]) if width > span else low


class _Pack:
    """The suffixes of some documents, in runs that start with windows around the same gram.

    Every window of `length` bytes is filed under the gram in it with the lowest
    hash. Equal windows are filed alike wherever they occur, so a window is
    repeated only if its gram is.
    """

    def __init__(self, docs: np.ndarray, ends: np.ndarray, text: bytes, length: int):
        self.length, self.text = length, np.frombuffer(text, np.uint8)
        fits = np.ones(len(self.text), bool)
        for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True):
            fits[max(a, b - length + 1):b] = False
        runs = []
        for at, hasher in self._stretches():
            grams = hasher.grams(GRAM)
            lowest = _lowest((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
            starts = np.flatnonzero(fits[at:at + len(lowest)])
            if not len(starts):
                continue
            gram = (lowest[starts] & _PLACE).astype(np.int64)
            first = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (starts[1:] != starts[:-1] + 1)])
            last = np.r_[first[1:] - 1, len(starts) - 1]
            a, b, gram = starts[first], starts[last], gram[first]
            runs.append((a + at, b + at + 1, grams[gram], mixed(hasher.spans(a, b + length) + (gram - a).astype(np.uint64))))
        empty = (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
        # Window starts [start, stop), their gram, and all that the windows cover.
        self.start, self.stop, self.gram, self.context = (np.concatenate(x) for x in zip(*runs, strict=True)) if runs else empty
        self.place = np.searchsorted(ends, self.start, side="right")
        self.doc = docs.view(np.uint64)[self.place] ^ _SIGN   # in the order of the signed numbers

    def _stretches(self) -> Iterator[tuple[int, _Hasher]]:
        for at in range(0, max(0, len(self.text) - self.length + 1), SEGMENT):
            yield at, _Hasher(self.text[at:at + SEGMENT + self.length - 1], SEGMENT + self.length)

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, hashes and documents of the single windows of some runs."""
        counts = self.stop[runs] - self.start[runs]
        starts = np.repeat(self.start[runs] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        hashes = np.empty(len(starts), np.uint64)
        for at, hasher in self._stretches() if len(starts) else ():
            here = slice(*np.searchsorted(starts, [at, at + SEGMENT]))
            hashes[here] = hasher.spans(starts[here] - at, starts[here] - at + self.length)
        return starts, hashes, np.repeat(self.doc[runs], counts)


class _Keys:
    """Distinct (digit, next digit) keys of a pack, sorted, each with its first document."""

    def __init__(self, digit: np.ndarray, following: np.ndarray, doc: np.ndarray):
        order = np.lexsort((doc, following, digit))
        digit, following, doc = digit[order], following[order], doc[order]
        new = np.r_[True, (digit[1:] != digit[:-1]) | (following[1:] != following[:-1])][:len(digit)]
        self.columns = digit[new], following[new], doc[new]
        self.own = np.empty(len(order), np.int64)
        self.own[order] = np.cumsum(new) - 1

    def rows(self, pack: int, parts: int) -> pa.RecordBatch:
        """The keys dealt by their leading bits; bytes of equal weight lie together, which packs well."""
        shift = np.uint64(65 - parts.bit_length())
        cuts = np.searchsorted(self.columns[0] >> shift, np.arange(parts + 1, dtype=np.uint64))
        full = np.flatnonzero(cuts[1:] > cuts[:-1])
        data = [np.concatenate([c[cuts[i]:cuts[i + 1]] for c in self.columns]).view(np.uint8).reshape(-1, 8).T.tobytes() for i in full]
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(np.full(len(full), pack)), pa.array(data, pa.binary())],
                                          ["part", "pack", "keys"])


# What the sort finds out about a key: an earlier document has it too; the digit goes on in different ways.
EARLIER, SPLITS = 1, 2


def _sort_part(table: pa.Table) -> pa.Table:
    """One part of a pass: sort the keys of all packs and mark those in equal groups."""
    columns = [np.frombuffer(k, np.uint8).reshape(8, -1).T.copy().view(np.uint64).reshape(3, -1) for k in table["keys"].to_pylist()]
    digit, following, doc = np.concatenate(columns, axis=1)
    marks = np.zeros(len(digit), np.uint8)
    order = np.argsort(digit)
    same = digit[order[1:]] == digit[order[:-1]]
    left = order[np.r_[False, same] | np.r_[same, False]]   # alone in its group: done
    if len(left):
        left = left[np.lexsort((doc[left], following[left], digit[left]))]
        d, f, own = digit[left], following[left], doc[left]
        group = np.r_[True, d[1:] != d[:-1]]
        deeper = group | np.r_[True, f[1:] != f[:-1]]
        first = np.flatnonzero(group)
        several = np.add.reduceat(deeper.astype(np.int64), first) > 1
        marks[left] = SPLITS * several[np.cumsum(group) - 1] + EARLIER * (own > own[np.flatnonzero(deeper)][np.cumsum(deeper) - 1])
    ends = np.cumsum([c.shape[1] for c in columns])
    return pa.table({"pack": table["pack"], "part": table["part"],
                     "marks": pa.array([m.tobytes() for m in np.split(marks, ends[:-1])], pa.binary())})


def _passes(pack: _Pack, answers: list[np.ndarray], number: int) -> Iterator[_Keys | np.ndarray]:
    """The keys of the next pass; after the last, start and end of all repeated stretches (they may overlap)."""
    # First pass: the gram alone. One that a single document has is done.
    keys = _Keys(pack.gram, np.full(len(pack.gram), number, np.int64).view(np.uint64), pack.doc)
    if not answers:
        yield keys
        return
    within = np.zeros(len(keys.columns[0]), bool)
    within[keys.own[pack.doc != keys.columns[2][keys.own]]] = True
    left = np.flatnonzero((answers[0] & SPLITS > 0)[keys.own] | within[keys.own])
    # Second: all bytes that the run of windows covers. Equal ones settle the whole run.
    keys = _Keys(pack.gram[left], pack.context[left], pack.doc[left])
    if len(answers) == 1:
        yield keys
        return
    repeated = (answers[1] & EARLIER > 0)[keys.own] | (pack.doc[left] > keys.columns[2][keys.own])
    whole, open_runs = left[repeated], left[~repeated & (answers[1] & SPLITS > 0)[keys.own]]
    # Third: single windows, where some of a run may be repeated and others not.
    starts, hashes, docs = pack.windows(open_runs)
    keys = _Keys(hashes, np.zeros_like(hashes), docs)
    if len(answers) == 2:
        yield keys
        return
    single = starts[(answers[2] & EARLIER > 0)[keys.own] | (docs > keys.columns[2][keys.own])]
    yield np.stack([np.r_[pack.start[whole], single], np.r_[pack.stop[whole] - 1, single] + pack.length], axis=1)


def _read(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bytes, Iterator]]:
    for row in range(batch.num_rows):
        number, docs, ends, text, *found = (batch.column(i)[row].as_py() for i in range(batch.num_columns))
        docs, ends = np.frombuffer(docs, np.int64), np.frombuffer(ends, np.int64)
        answers = [np.frombuffer(b"".join(x["marks"] for x in sorted(a or [], key=lambda x: x["part"])), np.uint8) for a in found]
        yield number, docs, ends, text, next(_passes(_Pack(docs, ends, text, length), answers, number))


def _packing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs: list[int] = []
    texts: list[bytes] = []
    size = 0

    def ready() -> pa.RecordBatch:
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([docs[0]], pa.int64()), pa.array([size], pa.int64()), pa.array([np.array(docs, np.int64).tobytes()], pa.binary()),
            pa.array([ends.tobytes()], pa.binary()), pa.array([b"".join(texts)], pa.binary())], ["pack", "size", "docs", "ends", "text"])

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            if docs and size + len(text) > PACK_BYTES:
                yield ready()
                docs, texts, size = [], [], 0
            docs.append(doc)
            texts.append(text)
            size += len(text)
    if docs:
        yield ready()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Return key, n_bytes, spans (removed stretches: start, end) and kept (what is left, as bytes) per document.

    Texts count as UTF-8 bytes, null as empty. A byte goes if it lies in a string of
    `length` bytes that also starts in a document with a smaller key, judged on the
    texts as they are. Strings never cross documents; repeats within one document
    stay. `key` is a unique, non-null long. A cut may split a character, so `kept` is
    binary.

    All suffixes are sorted to a depth of `length` bytes, most significant digits
    first, and a suffix leaves the sort as soon as no other document shares its
    digits. Passes: a gram of 24 bytes, the bytes around it, single windows. Suffixes
    next to each other that share a gram move as one. Digits are 64-bit hashes. A
    text is stored once, in packs, and stays in place: only keys and marks move, one
    per pack and key, so a passage in a third of all documents is no hot group.
    """
    if length <= GRAM:
        raise ValueError(f"length must exceed {GRAM} bytes")
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    # Bucketed by pack, so that joining the marks to the texts moves the marks only.
    name = f"packs_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.select(key, text).mapInArrow(_packing, "pack long, size long, docs binary, ends binary, text binary") \
        .write.bucketBy(buckets, "pack").option("path", scratch.path("packs")).option("compression", "zstd").saveAsTable(name)
    packs = spark.table(name)
    size = packs.agg(F.sum("size")).first()[0] or 0
    parts = 1 << max(PARTS - 1, size // SORTED_BYTES).bit_length()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, _, _, _, keys in _read(batch, length):
                yield keys.rows(number, parts)

    known = packs.drop("size")
    for turn in range(3):
        marks = known.mapInArrow(ask, "part int, pack long, keys binary").groupBy("part") \
            .applyInArrow(_sort_part, "pack long, part int, marks binary")
        marks = scratch.store(marks, f"marks-{turn}").groupBy("pack").agg(F.collect_list(F.struct("part", "marks")).alias(f"marks{turn}"))
        known = known.join(marks, "pack", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, ends, data, found in _read(batch, length):
                found = found[np.argsort(found[:, 0], kind="stable")]
                upto = np.maximum.accumulate(found[:, 1])
                place = np.searchsorted(ends, found[:, 0], side="right")
                new = np.flatnonzero(np.r_[True, (found[1:, 0] > upto[:-1]) | (place[1:] != place[:-1])][:len(found)])
                stretches: dict[int, list[tuple[int, int]]] = {}
                for doc, a, b in zip(place[new].tolist(), found[new, 0].tolist(), upto[np.r_[new[1:] - 1, len(found) - 1]][:len(new)].tolist(), strict=True):
                    stretches.setdefault(doc, []).append((a, b))
                spans, kept = [], []
                for doc, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)):
                    gone = stretches.get(doc, [])
                    spans.append([{"start": a - start, "end": b - start} for a, b in gone])
                    kept.append(b"".join(data[a:b] for a, b in zip([start, *(b for _, b in gone)], [*(a for a, _ in gone), end], strict=True)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids), pa.array(np.diff(ends, prepend=0)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                    [key, "n_bytes", "spans", "kept"])

    result = known.mapInArrow(cut, f"`{key}` long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    spark.sql(f"DROP TABLE {name}")   # the catalog's entry; the files stay until the application ends
    return result

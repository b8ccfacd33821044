"""How much more a text looks like a target corpus than like the whole: cross-entropy difference of two word models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proglens.llm.scratch import Scratch
from proglens.llm.words import ALNUM, mixed, utf8, word_hashes

# Pseudo-counts by which a pair's probability leans on that of its second word.
SMOOTHING = 20.0
# Words of the texts that are counted together, and words whose terms are summed up in one place.
CHUNK_WORDS, BUCKET_WORDS = 1_000_000, 500_000


def _packed(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on, so that small numbers compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type = np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words in a vocabulary of their chunk."""
    keys: list[pa.Array] = []
    texts: list[np.ndarray] = []

    def chunk() -> pa.RecordBatch:
        words, numbers = np.unique(np.concatenate(texts), return_inverse=True)
        sizes = np.array([len(t) for t in texts], np.int64)
        columns = [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), values)
                   for values in (pa.concat_arrays(keys), pa.array(sizes))]
        packed = [pa.array([_packed(x)], pa.binary()) for x in (np.diff(words, prepend=np.uint64(0)), numbers.astype(np.uint32))]
        keys.clear(), texts.clear()
        return pa.RecordBatch.from_arrays([*columns, *packed], ["keys", "sizes", "words", "numbers"])

    held = 0
    for batch in batches:
        for i, value in enumerate(utf8(batch.column(1))):
            keys.append(batch.column(0).slice(i, 1))
            texts.append(word_hashes(value, ALNUM) & ~np.uint64(1))
            held += len(texts[-1]) + 1
            if held > CHUNK_WORDS:
                yield chunk()
                held = 0
    if texts:
        yield chunk()


def _terms(words: bytes, numbers: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct terms of a chunk, and the place of each word and then of each pair among them.

    Terms are words (even hashes) and pairs of a word and the one before it
    (odd hashes). The first word of a text follows an empty one.
    """
    own = np.cumsum(_unpacked(words))[_unpacked(numbers, np.uint32)]
    before = np.r_[np.zeros(min(1, len(own)), np.uint64), own[:-1]]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return np.unique(np.concatenate([own, mixed(own + mixed(before + np.uint64(1))) | np.uint64(1)]), return_inverse=True)


def _marked(places: list[int] | None, n: int) -> np.ndarray:
    """1 for the texts of a chunk that belong to the target, 0 for others."""
    return np.bincount(np.array(places or [], np.int64), minlength=n)


def _count(buckets: int):
    """How often each chunk and its target texts hold each term, in one row per chunk and bucket of terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                terms, places = _terms(row["words"], row["numbers"], sizes)
                marked = np.tile(np.repeat(_marked(row["inside"], len(sizes)) > 0, sizes), 2)
                counts = [np.bincount(x, minlength=len(terms)).astype(np.uint32) for x in (places, places[marked])]
                bucket = ((terms >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(terms)], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["chunk"]] * len(parts), pa.int64()), pa.array(bucket[starts]),
                    pa.array([_packed(np.diff(terms[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                    *[pa.array([_packed(x[p]) for p in parts], pa.binary()) for x in counts]],
                    ["chunk", "bucket", "terms", "everything", "target"])
    return count


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of the whole corpus for the terms of each row, and the number of distinct words once per bucket."""
    held: list[tuple] = []

    def summed() -> pa.RecordBatch:
        parts = [np.cumsum(_unpacked(r[2])) for r in held]
        terms, places = np.unique(np.concatenate(parts), return_inverse=True)
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        sums = []
        for column in (3, 4):
            total = np.zeros(len(terms), np.int64)
            np.add.at(total, places, np.concatenate([_unpacked(r[column], np.uint32) for r in held]))
            sums.append(pa.array([_packed(x) for x in np.split(total[places], cuts)], pa.binary()))
        distinct = [int((terms & np.uint64(1) == 0).sum())] + [0] * (len(held) - 1)
        rows = [pa.array([r[i] for r in held], pa.int64()) for i in (0, 1)]
        held.clear()
        return pa.RecordBatch.from_arrays([*rows, pa.array(distinct, pa.int64()), *sums],
                                          ["chunk", "bucket", "distinct", "everything", "target"])

    for batch in batches:
        for i in range(batch.num_rows):
            row = tuple(c[i].as_py() for c in batch.columns)
            if held and held[-1][1] != row[1]:
                yield summed()
            held.append(row)
    if held:
        yield summed()


def _losses(counts: np.ndarray, places: np.ndarray, own: np.ndarray, text: np.ndarray, sizes: np.ndarray,
            taken: np.ndarray, total: int, scale: float, distinct: int) -> np.ndarray:
    """Mean negative log probability of each text's words after the ones before them, in a model that has not seen the text.

    `taken` is 1 for texts that the counts hold, whose `own` counts are then
    taken out again. `scale` brings both models to the same size.
    """
    n = len(text)
    others = (counts[places] - own * np.tile(taken[text], 2)) * scale
    single, pairs = others[:n], others[n:]
    rest = ((total - taken * sizes) * scale)[text]
    alone = (single + 1) / (rest + distinct)
    context = np.where(np.diff(text, prepend=-1) > 0, rest, np.r_[np.zeros(min(1, n)), single[:-1]])
    loss = -np.log((pairs + SMOOTHING * alone) / (context + SMOOTHING))
    return np.bincount(text, loss, len(sizes)) / np.maximum(sizes, 1)


def cross_entropy_difference(docs: DataFrame, targets: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, n_words, target_loss, background_loss (mean per word) and difference for every row.

    `targets` holds the keys of the documents that the target model learns
    from; the background model learns from all. Both use word pairs over one
    vocabulary with the same smoothing, and the larger corpus is scaled to the
    size of the smaller. A higher difference (background_loss - target_loss)
    means closer to the target. A text is always scored by models without its
    own words. Texts without words, null included, have null losses and difference 0.
    Without targets the difference says nothing, but is finite.

    Every distinct word and pair of the corpus has counts of its own. Texts are
    taken in chunks of bounded size. Each chunk sends its distinct terms, with
    their counts, to buckets by hash and gets the sums of the whole corpus
    back, so a frequent term moves once per chunk and no task holds the model.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    kind = docs.schema[key].dataType.simpleString()
    chunks = scratch.store(docs.select(key, text).mapInArrow(
        _chunks, f"keys array<{kind}>, sizes array<long>, words binary, numbers binary")
        .withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    # Only keys meet the targets; the stored places are small enough to be sent to the texts, not the other way round.
    wanted = targets.select(F.col(key).alias("_key")).where("_key IS NOT NULL").distinct()
    marks = scratch.store(chunks.select("chunk", F.posexplode(F.arrays_zip("keys", "sizes")).alias("_place", "_text"))
                          .select("chunk", "_place", F.col("_text.keys").alias("_key"), F.col("_text.sizes").alias("_size"))
                          .join(wanted, "_key", "left_semi").groupBy("chunk")
                          .agg(F.collect_list("_place").alias("inside"), F.sum("_size").alias("target")), "marks")
    totals = [t.agg(F.sum(n)).first()[0] or 0 for t, n in (
        (chunks, F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)), (marks, "target"))]
    scales = [min(1.0, totals[1 - i] / totals[i]) if all(totals) else 1.0 for i in (0, 1)]

    texts = chunks.join(marks, "chunk", "left").select("chunk", "keys", "inside", "sizes", "words", "numbers")
    counted = texts.drop("keys").mapInArrow(
        _count(totals[0] // BUCKET_WORDS + 1), "chunk long, bucket long, terms binary, everything binary, target binary")
    sums = scratch.store(counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _sum, "chunk long, bucket long, distinct long, everything binary, target binary"), "sums")
    distinct = sums.agg(F.sum("distinct")).first()[0] or 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def scored() -> pa.RecordBatch:
            first = held[0]
            keys, sizes = first.column(1)[0].values, first.column(3)[0].values.to_numpy()
            inside = _marked(first.column(2)[0].as_py(), len(sizes))
            _, places = _terms(first.column(4)[0].as_py(), first.column(5)[0].as_py(), sizes)
            text = np.repeat(np.arange(len(sizes)), sizes)
            own = np.concatenate([repeats[same] for half in np.split(places, 2) for _, same, repeats in [
                np.unique(text * (places.max(initial=0) + 1) + half, return_inverse=True, return_counts=True)]])
            losses = []
            for i, taken in enumerate((np.ones_like(inside), inside)):
                counts = np.concatenate([np.empty(0, np.int64), *[_unpacked(r.column(7 + i)[0].as_py(), np.int64) for r in held[1:]]])
                losses.append(_losses(counts, places, own, text, sizes, taken, totals[i], scales[i], distinct))
            far, near = losses
            held.clear()
            return pa.RecordBatch.from_arrays(
                [keys, pa.array(sizes), *[pa.array(x, pa.float64(), mask=sizes == 0) for x in (near, far)], pa.array(far - near)],
                [key, "n_words", "target_loss", "background_loss", "difference"])

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                if held and row.column(6)[0].as_py() is None:
                    yield scored()
                held.append(row)
        if held:
            yield scored()

    # Nulls sort first, so each chunk's texts come before its counts.
    both = texts.unionByName(
        sums.select("chunk", "bucket", "everything", "target"), allowMissingColumns=True)
    return both.repartition("chunk").sortWithinPartitions("chunk", "bucket").mapInArrow(
        score, f"`{key}` {kind}, n_words long, target_loss double, background_loss double, difference double")

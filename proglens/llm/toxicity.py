"""Toxic passages in texts: maximum-scoring segments of word log-odds, judged by extreme-value statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proglens.llm.words import ALNUM, utf8, word_hashes

# Labelled documents that the model is fitted on, the lowest by a hash of their key. Their words bound the model's size.
TRAINING_ROWS = 50_000
# Weight of the Dirichlet prior against the training text; standard errors taken off each log-odds; cost of each word.
PRIOR, CAUTION, COST = 0.05, 1.64, 0.25
# A passage is reported if chance gives clean text of that length fewer than this many as high.
SIGNIFICANT = 0.01


@dataclass
class ToxicityModel:
    words: np.ndarray     # sorted hashes of the words that tell toxic from clean text
    weights: np.ndarray   # their scores; every other word, met in training or not, scores -COST
    decay: float          # extreme-value parameters: clean text of n words holds
    rate: float           # rate * n * exp(-decay * s) segments that score s or more
    bias: float           # logistic calibration of a document's evidence
    slope: float

    @property
    def informed(self) -> bool:
        """Whether the labels told anything, so that scores differ between documents."""
        return self.slope > 0 and len(self.words) > 0

    def scores(self, text: bytes) -> np.ndarray:
        """The score of each word of a text, in order."""
        return _scores(text, self.words, self.weights)

    def evidence(self, words: int, scores: np.ndarray) -> float:
        """How far the segments exceed what chance gives, summed on a log scale."""
        return float(np.maximum(0.0, self.decay * scores - np.log(max(self.rate * words, 1e-300))).sum())

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.slope * np.log1p(evidence)))))


def _scores(text: bytes, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    own = word_hashes(text, ALNUM)
    if not len(words):
        return np.full(len(own), -COST)
    at = np.minimum(np.searchsorted(words, own), len(words) - 1)
    return np.where(words[at] == own, weights[at], -COST)


def top_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in one pass.

    No segment can be extended or shortened to a higher score, and none overlap.
    """
    total = np.cumsum(scores)
    begin: list[int] = []
    end: list[int] = []
    low: list[float] = []     # sum before the segment
    high: list[float] = []    # sum at its end
    link: list[int] = []      # nearest earlier segment with a lower `low`
    for at in np.flatnonzero(scores > 0).tolist():
        first, under, over = at, float(total[at] - scores[at]), float(total[at])
        while True:
            j = len(low) - 1
            while j >= 0 and low[j] >= under:
                j = link[j]
            if j < 0 or high[j] >= over:
                break
            first, under = begin[j], low[j]   # joins with segment j and all after it
            del begin[j:], end[j:], low[j:], high[j:], link[j:]
        begin.append(first)
        end.append(at + 1)
        low.append(under)
        high.append(over)
        link.append(j)
    return [(a, b, h - x) for a, b, x, h in zip(begin, end, low, high, strict=True)]


def _log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    both = toxic + clean
    prior = PRIOR * both
    t, c = toxic + prior + 1e-9, clean + prior + 1e-9
    odds = np.log(t / (t.sum() + 1e-9)) - np.log(c / (c.sum() + 1e-9))
    sure = np.abs(odds) - CAUTION * np.sqrt(1 / t + 1 / c)
    return np.where(both > 0, np.sign(odds) * np.maximum(0.0, sure), 0.0) - COST


def _decay(weights: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of: mean of exp(decay * score) over clean words = 1."""
    share = clean / max(clean.sum(), 1)
    used = share > 0
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        over = np.exp(np.minimum(middle * weights[used], 700)) @ share[used] > 1
        low, high = (low, middle) if over else (middle, high)
    return low


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Newton's method for two coefficients, lightly held back so that separable labels have a finite answer."""
    features, w = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (n * (y - p)) - 0.1 * w
        curve = (features * (n * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0]), float(max(w[1], 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn word scores, chance levels and calibration from at most `rows` labelled documents.

    `labels` has the key and 0 or 1; rows with a null in either are passed over.
    A word counts once per document. Without labelled documents, or with one
    label only, every document gets the share of toxic labels (0.5 without any).
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_toxic")) \
        .orderBy(F.xxhash64(key), key).limit(rows)
    training = docs.select(key, text).join(F.broadcast(chosen), key).select(text, "_toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list] = ([], [])
            for value, toxic in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                found[toxic > 0].append(np.unique(word_hashes(value, ALNUM)))
            for toxic, texts in enumerate(found):
                if texts:
                    words, n = np.unique(np.concatenate(texts), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n * (not toxic)), pa.array(n * toxic)],
                                                     ["word", "clean", "toxic"])

    counts = training.mapInArrow(count, "word long, clean long, toxic long").groupBy("word") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    words, clean, toxic = (counts[c].to_numpy() for c in ("word", "clean", "toxic"))
    order = np.argsort(words.view(np.uint64))
    words, clean, toxic = words.view(np.uint64)[order], clean[order].astype(float), toxic[order].astype(float)
    weights = _log_odds(toxic, clean) if toxic.any() and clean.any() else np.full(len(words), -COST)
    decay = _decay(weights, clean)
    telling = weights != -COST
    words, weights = words[telling], weights[telling]
    shared = docs.sparkSession.sparkContext.broadcast((words, weights))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, scores = [], []
            for value in utf8(batch.column(0)):
                own = _scores(value, *shared.value)
                sizes.append(len(own))
                scores.append([s for _, _, s in top_segments(own)])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sizes, pa.int64()), pa.array(scores, pa.list_(pa.float64()))],
                                             ["toxic", "words", "scores"])

    found = training.mapInArrow(segments, "toxic int, words long, scores array<double>").persist()
    # The rate's most likely value, given the best segment of each clean document.
    best = F.coalesce(F.array_max("scores"), F.lit(0.0))
    level = found.where("toxic = 0 AND words > 0").agg(F.count(F.lit(1)), F.sum(F.col("words") * F.exp(-decay * best))).first()
    rate = (level[0] or 1) / max(level[1] or 1.0, 1e-9)
    over = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.greatest(
        F.lit(0.0), decay * s - F.log(F.greatest(rate * F.col("words"), F.lit(1e-300)))))
    bins = found.groupBy(F.round(F.log1p(over), 2).alias("x")).agg(F.avg("toxic").alias("y"), F.count(F.lit(1)).alias("n")).toPandas()
    found.unpersist()
    bias, slope = _logistic(*(bins[c].to_numpy(float) for c in "xyn"))
    return ToxicityModel(words, weights, decay, rate, bias, slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score (0 to 1) and passages to every row of `docs`; columns of these names are replaced.

    Passages are the significant segments: first word, word after the last, score,
    and how many such segments chance gives clean text of that length. Words
    are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
    Null, empty and wordless texts have no evidence and get the lowest score.
    """
    docs = docs.drop("score", "passages")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("by_chance", pa.float64())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores, passages = [], []
            for value in utf8(batch.column(batch.schema.get_field_index(text))):
                weights = own.scores(value)
                found = top_segments(weights)
                scores.append(own.probability(own.evidence(len(weights), np.array([s for _, _, s in found]))))
                chance = [own.rate * len(weights) * float(np.exp(-own.decay * s)) for _, _, s in found]
                passages.append([{"start": a, "end": b, "score": s, "by_chance": c}
                                 for (a, b, s), c in zip(found, chance, strict=True) if c < SIGNIFICANT])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))],
                [*batch.schema.names, "score", "passages"])

    kind = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                     T.StructField("score", T.DoubleType()), T.StructField("by_chance", T.DoubleType())]))
    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("passages", kind)]))

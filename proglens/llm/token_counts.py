"""Exact token counts of whole texts for a given tokenizer file."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from proglens.llm.words import split_words, utf8

# Pre-tokens in the broadcast table, and those that one task reports as its most frequent.
FREQUENT = 50_000
# The sample that fills the table: tasks, and pre-tokens that each of them reads. No count depends on it.
SAMPLE_TASKS, SAMPLE_WORDS = 4, 1_000_000
# Pre-tokens whose lengths a worker remembers at once.
CACHED = 1_000_000
# Longer pre-tokens are encoded each time, so that caches stay small.
CACHED_BYTES = 64


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the most frequent among the first `SAMPLE_WORDS` pre-tokens of a task; none if it has no texts."""
    words = chain.from_iterable(piece for batch in batches for text in utf8(batch.column(0)) for piece in split_words(text))
    top = Counter(w for w in islice(words, SAMPLE_WORDS) if len(w) <= CACHED_BYTES).most_common(FREQUENT)
    if top:
        yield pa.RecordBatch.from_arrays([pa.array([[w for w, _ in top]], pa.list_(pa.binary())),
                                          pa.array([[n for _, n in top]], pa.list_(pa.int64()))], ["words", "counts"])


class _Lengths(dict):
    """Tokens of each pre-token: the frequent ones from the start, others once they are met."""

    def __init__(self, frequent: dict[bytes, int], tokenizer):
        super().__init__(frequent)
        self._frequent, self._tokenizer = frequent, tokenizer

    def __missing__(self, word: bytes) -> int:
        n = len(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHED + len(self._frequent):
                self.clear()
                self.update(self._frequent)
            self[word] = n
        return n


# The cache outlives a task, as long as its worker process serves the same job.
_workers: dict[str, _Lengths] = {}


def _load(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, n_bytes (UTF-8) and n_tokens of every row's whole text; null and empty texts have 0.

    `tokenizer_file` is a `tokenizers` JSON file, readable by the driver, whose
    pre-tokens never span white space. Special strings inside a text count as
    the library counts them by default; none are added.

    A text is the sum of its pre-tokens, which repeat a lot. The lengths of those
    that are frequent in a bounded sample go to all workers as one table. Others
    are encoded where they occur and kept in the worker's cache, so the sample
    only decides how fast the counts come. Nothing is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    common: Counter = Counter()
    for words, counts in docs.select(text).mapInArrow(_frequent, "words array<binary>, counts array<long>").take(SAMPLE_TASKS):
        common.update(dict(zip(map(bytes, words), counts, strict=True)))
    tokenizer = _load(definition)
    lengths = {w: len(tokenizer.encode(w.decode(), add_special_tokens=False).ids) for w, n in common.most_common(FREQUENT) if n > 1}
    model = docs.sparkSession.sparkContext.broadcast((lengths, definition))
    job = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if job not in _workers:
            frequent, own = model.value
            _workers.clear()
            _workers[job] = _Lengths(frequent, _load(own))
        known = _workers[job]
        for batch in batches:
            sizes, tokens = [], []
            for value in utf8(batch.column(1)):
                sizes.append(len(value))
                tokens.append(sum(sum(map(known.__getitem__, words)) for words in split_words(value)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                                             [key, "n_bytes", "n_tokens"])

    return docs.select(key, text).mapInArrow(count, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")

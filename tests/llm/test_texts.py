import os
import re

import pytest

from proglens.llm import decontamination, language_model, near_duplicates, repeats, token_counts
from tests.llm.corpus import SCHEMA, documents

ROWS = documents()
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    # Several partitions, so that copies meet across tasks; an extra column with a name the operators use.
    return spark.createDataFrame(ROWS, SCHEMA).withColumnRenamed("lang", "n_words").repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_tokenizer(docs, nothing):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(file)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, file).collect()}
    assert got == {i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in ROWS}
    assert token_counts.count_tokens(nothing, file).count() == 0


def test_token_counts_shuffle_nothing_and_ignore_the_sample(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The long text goes on after the sample has ended.
    rows = [(0, "so on " * token_counts.SAMPLE_WORDS + "rarely"), (1, "so on"), (2, "rarely")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "docs"))
    counted = token_counts.count_tokens(spark.read.parquet(str(tmp_path / "docs")), file)
    got = {r.doc_id: r.n_tokens for r in counted.collect()}
    assert got[0] == got[1] * token_counts.SAMPLE_WORDS + got[2]
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()


def test_repeats_equal_a_search_for_every_string(docs, nothing):
    seen: set[bytes] = set()
    expect = {}
    for i, text, *_ in sorted(ROWS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, window in enumerate(own):
            if window in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
        expect[i] = (len(data), spans, bytes(c for c, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == expect
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, nothing, size):
    sets = {}
    for i, text, *_ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        k = min(size, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            if i < j and sets[i] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs, words=size).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_benchmark_passages_equal_a_search_for_every_window(spark, docs, nothing):
    long = [t for _, t, *_ in ROWS if t and len(t.split()) > 30]
    items = [(1, " ".join(long[0].split()[3:20]).upper()), (2, " ".join(long[1].split()[:12])), (2, " ".join(long[1].split()[:12])),
             (3, "a b"), (4, None), (None, " ".join(long[2].split()[5:18])), (5, "..."), (10, " ".join(long[1].split()[:11]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    got = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark).collect()}
    for i, text, *_ in ROWS:
        words, hit, owners = split(text), set(), set()
        for item, passage in items:
            passage = split(passage)
            for k in range(max(1, len(passage) - 9) if passage else 0):
                window = passage[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        owners |= {str(item)} if item is not None else set()
        assert got[i].n_words == len(words)
        assert {x for s in got[i].spans for x in range(s.start, s.end)} == hit
        assert got[i]["items"] == sorted(owners)
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    assert all(not r.spans for r in decontamination.find_passages(docs, benchmark.limit(0)).collect())


def test_language_scores_rank_unseen_target_texts_first(spark):
    import random
    rnd = random.Random(3)
    near, far = [f"n{i}" for i in range(60)], [f"f{i}" for i in range(60)]
    rows = [(i, " ".join(rnd.choices(near if i % 2 else far, k=80))) for i in range(200)] + [(200, None), (201, "!?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    targets = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(None,), (1,)], "doc_id long")
    got = {r.doc_id: r for r in language_model.cross_entropy_difference(docs, targets).collect()}
    assert len(got) == 202
    assert min(got[i].difference for i in range(101, 200, 2)) > max(got[i].difference for i in range(100, 200, 2))
    assert got[200].difference == got[201].difference == 0 and got[200].target_loss is None
    assert language_model.cross_entropy_difference(docs.limit(0), targets).count() == 0


def test_language_scores_equal_models_of_all_words(spark, monkeypatch):
    from collections import Counter
    from math import log
    # More distinct pairs than a table of a million counters can tell apart, in several buckets.
    monkeypatch.setattr(language_model, "BUCKET_WORDS", 300_000)
    texts = {i: [f"w{(i * 7919 + j * j * 31) % 600_011}" for j in range(3000)] + ["and", "so", "on"] * (i % 5) for i in range(500)}
    texts |= {500: ["and"], 501: []}
    targets = set(range(0, 500, 3))
    words, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for i, own in texts.items():
        for model in (0, 1) if i in targets else (0,):
            words[model].update(own)
            pairs[model].update(zip([None, *own], own))
    total = [sum(w.values()) for w in words]

    def loss(i, model):
        own, held = texts[i], model == 0 or i in targets
        single, double = Counter(own if held else []), Counter(zip([None, *own], own) if held else [])
        scale = min(1, total[1 - model] / total[model])
        size = (total[model] - len(own) * held) * scale
        lost = 0
        for before, word in zip([None, *own], own):
            context = size if before is None else (words[model][before] - single[before]) * scale
            alone = ((words[model][word] - single[word]) * scale + 1) / (size + len(words[0]))
            lost -= log(((pairs[model][before, word] - double[before, word]) * scale + 20 * alone) / (context + 20))
        return lost / len(own)

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in language_model.cross_entropy_difference(
        docs, spark.createDataFrame([(i,) for i in targets], "doc_id long")).collect()}
    assert {i: r.n_words for i, r in got.items()} == {i: len(t) for i, t in texts.items()}
    for i in [*range(0, 500, 25), 499, 500]:
        assert (got[i].background_loss, got[i].target_loss) == pytest.approx((loss(i, 0), loss(i, 1)))
        assert got[i].background_loss > 0 and got[i].target_loss > 0

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from proglens.llm import mixing, near_vectors, sharding, toxicity, url_rules
from tests.llm.corpus import SCHEMA, documents


def test_mix_stays_within_a_block_of_every_weight(spark):
    docs = spark.createDataFrame(documents(n=600), SCHEMA).repartition(6)
    weights = {"a": 5, "b": 3, "c": 1, mixing.REST: 1}
    rows = mixing.mix_sources(docs, weights, block_rows=4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert [r.position for r in rows] == sorted({r.position for r in rows})
    slots = {(r.lane, r.block): r.slot for r in rows}
    assert len(set(slots.values())) == len(slots)
    runs_out = min(max(s for (lane, _), s in slots.items() if lane == name) for name in weights)
    done = Counter()
    at = {s: lane for (lane, _), s in slots.items()}
    for slot in range(runs_out):
        done[at[slot]] += 1
        assert all(abs(done[name] - w * (slot + 1) / 10) < 1 for name, w in weights.items())
    empty = docs.limit(0)
    assert mixing.mix_sources(empty, mixing.tempered_weights(empty)).count() == 0


def test_every_source_of_a_long_tail_keeps_its_share(spark):
    sizes = {f"big{i}": 100 for i in range(99)} | {f"small{i}": 81 for i in range(150)} | {f"tiny{i}": 4 for i in range(60)} | {None: 81}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string").repartition(4)
    weights = mixing.tempered_weights(docs)
    total = sum(n ** 0.5 for n in sizes.values())
    assert weights[mixing.REST] == pytest.approx(1000 * (151 * 9 + 60 * 2) / total, abs=1)
    assert sum(weights.values()) == 1000
    got = mixing.mix_sources(docs, weights, block_rows=1).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    assert len({r.position for r in got}) == len(rows)
    # Until the first sources run out, and also after the tiny ones have.
    lane = [r for r in got if r.lane == mixing.REST]
    for end in (1400, 7000):
        done = Counter(r.source for r in lane if r.block < end)
        for name, n in sizes.items():
            if name is None or name[0] == "s":
                assert done[name] == pytest.approx(end * 9 / (151 * 9 + 60 * 2), rel=0.15, abs=2)


def test_vector_groups_equal_all_pairs(spark):
    rnd = np.random.default_rng(5)
    rows = []
    for i in range(300):
        base = np.random.default_rng(i % 40).standard_normal(24)
        rows.append((i, (base + rnd.standard_normal(24) * rnd.choice([0.02, 0.12, 0.2])).astype(np.float32).tolist(), i % 3))
    rows += [(300 + i, rows[0][1], 0) for i in range(100)]   # one vector holds a quarter of all rows
    odd = [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(410, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    good = {i: (np.array(v, float) / np.linalg.norm(v), k) for i, v, k in rows if i < 400}
    links = {i: [j for j, (w, m) in good.items() if j != i and m == k and v @ w >= 0.98] for i, (v, k) in good.items()}
    group = {i: i for i, *_ in rows}
    while True:
        new = {i: min([g, *(group[j] for j in links.get(i, []))]) for i, g in group.items()}
        if new == group:
            break
        group = new
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vector_groups(docs).collect()}
    assert got == {i: (len(links.get(i, [])), group[i], group[i] == i) for i in group}
    assert near_vectors.near_vector_groups(docs.limit(0)).count() == 0


def _shards(spark, sizes):
    rows = spark.createDataFrame([(g, i, s) for i, (g, s) in enumerate(sizes)], "g long, i long, s long").repartition(4)
    got = sharding.shard_by_bytes(rows, "g", "i", "s").collect()
    assert sorted(r.i for r in got) == list(range(len(sizes)))
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return shards


def test_shards_have_near_equal_bytes(spark):
    rnd = random.Random(1)
    sizes = [(rnd.randrange(-10**18, 10**18), rnd.randint(1, 300)) for _ in range(3000)]
    shards = _shards(spark, sizes + [(7, 100)] * 1500)   # a third of all rows share a key
    total = sum(s for _, s in sizes) + 150_000
    assert set(shards) == set(range(16))
    assert all(abs(sum(r.s for r in rows) - total / 16) < 0.12 * total / 16 for rows in shards.values())
    _shards(spark, [(5, 10), (5, 10), (-1, 1)])
    assert sharding.shard_by_bytes(spark.createDataFrame([], "g long, i long, s long"), "g", "i", "s").count() == 0


def test_top_segments_are_all_maximal_ones():
    def search(x):   # the best segment, then the same on both sides of it
        best = max(((sum(x[a:b]), -(b - a), a, b) for a in range(len(x)) for b in range(a + 1, len(x) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return search(x[:a]) + [(a, b)] + [(c + b, d + b) for c, d in search(x[b:])]

    rnd = random.Random(2)
    for _ in range(150):
        x = [rnd.choice([-3.1, -1.7, -0.3, 1.3, 2.9]) + rnd.random() / 100 for _ in range(rnd.randint(0, 14))]
        assert [(a, b) for a, b, _ in toxicity.top_segments(np.array(x))] == search(x)


def test_toxicity_of_held_out_texts(spark):
    rnd = random.Random(4)
    plain = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(800):   # insults are made up
        words = rnd.choices(plain, k=60)
        if i % 5 == 0:
            words[20:24] = rnd.choices(["grobnik", "flurzel", "snark"], k=4)
        rows.append((i, " ".join(words), "x"))
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (401, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert len(got) == 802 and all(0 <= r.score <= 1 for r in got.values())
    assert sum((got[i].score >= 0.5) == (i % 5 == 0) for i in range(400, 800)) >= 392
    found = got[500].passages[0]
    assert found.start >= 18 and found.end <= 26
    assert got[900].score == got[901].score < 0.5
    untaught = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {round(r.score, 2) for r in toxicity.score_toxicity(docs, untaught).collect()} == {0.5}


def test_url_rules_equal_a_check_of_every_rule(spark):
    rnd = random.Random(6)
    hosts = ["net", "a.net", "b.a.net", "c.b.a.net", "xa.net", "org", "é.org"]
    rules = [(h, p, rnd.choice(["allow", "block"])) for h in hosts for p in ["/", "/x", "/x/y", "/x/yé"] if rnd.random() < 0.6]
    urls = [f"http{rnd.choice(['', 's'])}://{rnd.choice(['', 'w.', 'W.v.'])}{rnd.choice(hosts)}{rnd.choice(['', '/', '/x', '/x/y/z', '/x/yéé', '?a', '#b'])}"
            f"{rnd.choice(['', '?q=/x', '#/x'])}" for _ in range(300)] + [None, "", "a.net/x", "://", "x://a.net://net/"]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] + [(0, urls[0], "old")], "page_id int, url string, rule string")
    got = url_rules.judge_urls(table.repartition(4), spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = got.collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        rest = (r.url or "").partition("://")[2]
        host = rest[:min(rest.find(c) if c in rest else len(rest) for c in "/?#")] if rest else ""
        path = rest[len(host):].partition("?")[0].partition("#")[0]
        host = host.lower()
        fits = [(len(h.split(".")), len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *best[2:]), r.url
    assert url_rules.judge_urls(table.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0
    assert got.where(F.col("verdict").isNull()).count() == 0


@pytest.mark.parametrize("rows", [0, 150])
def test_pipeline_stages(spark, tmp_path, rows):
    import corpus_pipeline
    docs = documents(n=max(rows, 20))[:rows or 0] if rows else []
    item = "the rain in this made up town falls mostly on the old tin roofs"
    docs = docs and docs + [(9000, f"before {item} after", "en", "a", 1), (None, "no id", "en", "a", 1), docs[30]]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d[0], 1, 0) for d in docs[:50]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in got]
    assert len(ids) == len(set(ids)) and 9000 not in ids
    if rows:
        assert None in ids and len(ids) > 60


def test_texts_that_share_an_id_are_no_duplicates(spark):
    import corpus_pipeline
    texts = ["one made up text about rivers and hills", "another text on quite different matters", "a third one that tells of neither"]
    rows = [(7, t, "en", "a", 1) for t in texts] + [(3, texts[0], "en", "a", 1)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(3, texts[0]), (7, texts[1]), (7, texts[2])])


def test_rows_without_an_id_are_filtered_too(spark, tmp_path):
    import corpus_pipeline
    item = "the rain in this made up town falls mostly on the old tin roofs"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["a made up text without an id", "a made up text without an id", f"before {item} after"]
    docs = spark.createDataFrame([(None, t, "en", "a", 1) for t in texts], SCHEMA).repartition(3)
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()) == texts[1:]
    assert [r.text for r in corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()] == texts[:2]


def test_short_benchmark_items_leak_unless_by_chance(spark, tmp_path):
    import corpus_pipeline
    rnd = random.Random(8)
    item = "which pewter heron guards mossy lantern quay"
    spark.createDataFrame([(1, item), (2, "w1 w2")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(20)], k=200)) for _ in range(50)] + [f"w3 {item} w4"]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()) == list(range(50))


def test_no_document_goes_if_the_labels_tell_nothing(spark, tmp_path):
    import corpus_pipeline
    docs = spark.createDataFrame([(i, f"harmless text {i}", "en", "a", 1) for i in range(40)], SCHEMA)
    for folder, labels in (("none", []), ("toxic", [(i, 1) for i in range(9)])):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{folder}").count() == 40


def test_words_outside_the_training_texts_are_neutral(spark):
    """Made-up words; 'bad' words stand for toxic ones."""
    docs = spark.createDataFrame([(i, "good day " * 9 + ("bad worse " * 9 if i % 2 else "")) for i in range(80)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int"))
    assert (model.scores(b" ".join(b"unseen%d" % i for i in range(5000))) == -toxicity.COST).all()
    assert (model.scores(b"Bad worse") > 0).all()


def test_working_tables_go_once_their_result_is_stored(spark, tmp_path):
    import corpus_pipeline
    docs = spark.createDataFrame([(i, f"text {i} " * 9, "en", "a", 1) for i in range(9)], SCHEMA)
    corpus_pipeline._release(docs)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert corpus_pipeline._working.folders
    corpus_pipeline._release(kept)   # still reads them
    assert kept.count() == 9 and corpus_pipeline._working.folders
    kept.write.parquet(f"{tmp_path}/kept")
    corpus_pipeline._release(spark.read.parquet(f"{tmp_path}/kept"))
    assert not corpus_pipeline._working.folders


def test_columns_with_the_names_of_results_are_replaced(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2], i, 1, "old", "old") for i in range(50)], "doc_id long, source string, size long, minor long, slot string, shard string")
    mixed = mixing.mix_sources(rows.withColumn("position", F.lit("old")), {"a": 1, "b": 1})
    assert len(set(mixed.columns)) == len(mixed.columns) and sorted(r.position for r in mixed.collect())[0] == 0
    dealt = sharding.shard_by_bytes(rows, "doc_id", "minor", "size", shards=4)
    assert len(set(dealt.columns)) == len(dealt.columns)
    assert {(r.shard, r.slot) for r in dealt.collect()} >= {(s, 0) for s in range(4)}

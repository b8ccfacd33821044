"""The columns of the corpus reports, worked out again from the stored tables in plain Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from proglens.llm import jobs

SECRETS = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 12),
           ("access", r"(AKIA[A-Z0-9]+)", 18), ("hex", r"([0-9a-f]+)", 16)]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _column(folder, table, key, value):
    rows = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    return dict(zip(rows[key].to_pylist(), rows[value].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(folder):
    return {key: text or "" for key, text in _column(folder, "documents", "doc_id", "text").items()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_report(spark, folder, texts):
    expected = {}
    for key, text in texts.items():
        hits = sorted((m.start(), place, m.end()) for place, (_, pattern, least) in enumerate(SECRETS)
                      for m in re.finditer(pattern, text, re.ASCII) if len(m[1]) >= least)
        expected[key] = (*[sum(h[1] == place for h in hits) for place in range(3)], _sha(",".join(f"{SECRETS[p][0]}:{a}:{b}" for a, p, b in hits)))
    assert any(sum(e[:3]) for e in expected.values())
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in jobs.document_secrets(spark, folder).collect()} == expected


def test_whitening_report(spark, folder):
    vectors = {k: v for k, v in _column(folder, "embeddings", "vec_id", "embedding").items() if v and None not in v and np.isfinite(v).all()}
    x = {k: np.floor(64 * np.array(v)).astype(np.int64) for k, v in vectors.items()}
    fit = np.unique(list(x.values()), axis=0)
    values, axes = (a[..., ::-1] for a in np.linalg.eigh(np.cov(fit.T, bias=True)))
    got = jobs.whitened_embeddings(spark, folder).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(k, c) for k in sorted(x) for c in range(1, 17)]
    for r in got:
        assert (r.n, r.deviation) == (len(fit), ((len(fit) * x[r.vec_id] - fit.sum(0)) ** 2).sum()) and r.identity_error < 1e-9
        own = (x[r.vec_id] - fit.mean(0)) @ axes[:, r.component - 1] / values[r.component - 1] ** 0.5
        assert (abs(r.whitened), r.explained) == pytest.approx((abs(own), values[r.component - 1] / values.sum()), abs=1e-8)


def test_leak_report(spark, folder, texts):
    words = lambda text: re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    holders = defaultdict(set)
    for item, text in _column(folder, "benchmark", "item_id", "text").items():
        own = words(text)
        for i in range(max(len(own) - 9, 1) if own else 0):
            holders[tuple(own[i:i + 10])].add(str(item))
    sizes, expected = {len(w) for w in holders}, {}
    for key, text in texts.items():
        own = words(text)
        found = [(i, n) for n in sizes for i in range(len(own) - n + 1) if tuple(own[i:i + n]) in holders]
        items = sorted({item for i, n in found for item in holders[tuple(own[i:i + n])]})
        expected[key] = (len(own), len({j for i, n in found for j in range(i, i + n)}), len(items), _sha(",".join(items)), bool(found))
    assert {r[0]: r[1:6] for r in jobs.benchmark_leaks(spark, folder).collect()} == expected


def test_shard_report(spark, folder, texts):
    got = jobs.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {k: (len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in texts.items()}
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert 0 <= shard < 16 and slots == list(range(len(slots)))


def test_toxicity_report(spark, folder, texts):
    got = jobs.document_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in got} == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)

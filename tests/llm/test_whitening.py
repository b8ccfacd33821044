import math

import numpy as np
import pytest

from proglens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def _rows():
    rnd = np.random.default_rng(4)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(rnd.normal(size=(300, 6)) @ rnd.normal(size=(6, 6)))]
    rows += [(1000 + i, rows[7][1], 0) for i in range(150)]   # a third of all rows are one vector
    return rows


def _odd(good):
    return [(None, good, 0), (3, good, 0), (2001, None, 0), (2002, [], 0), (2003, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (2004, [math.nan] * 6, 0),
            (2005, [math.inf] + [0.0] * 5, 0), (2006, [1.0] * 4, 0), (2007, [3e38] + [0.0] * 5, 0)]


@pytest.mark.parametrize("block", [whitening.BLOCK, 60])
def test_whitened_rows_equal_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK", block)   # ten rows a block: products of several tasks are added up
    rows = _rows()
    rows += _odd(rows[0][1])
    kept = [(k, v) for k, v, _ in rows if v is not None and len(v) == 6 and all(c is not None and abs(c) < 1e9 for c in v)]
    x = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * 64).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((x - total / n) @ axes / np.sqrt(values))[:, ::-1][:, :4]

    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect()
    found = sorted(found, key=lambda r: (r.vec_id is None, r.vec_id or 0, r.deviation))
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, ((n * x[i] - total) ** 2).sum()))
    assert [r.vec_id for r in found] == [kept[i][0] for i in order]
    assert [r.deviation for r in found] == [int(((n * x[i] - total) ** 2).sum()) for i in order]
    got = np.array([r.whitened for r in found])
    assert np.abs(got * np.sign((got * expected[order]).sum(0)) - expected[order]).max() < 1e-9
    assert np.allclose(found[0].explained, values[::-1][:4] / values.sum()) and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9


def test_equal_vectors_have_no_components(spark):
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n, r.deviation, r.whitened) for r in one) == [(1, 1, 0, []), (2, 1, 0, [])]
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0

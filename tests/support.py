"""Helpers for comparing Spark results with DuckDB and with expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        # A Spark struct compares like a DuckDB struct: by field name.
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def assert_same(actual, expected, float_tol=1e-6):
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_stored(monkeypatch, module) -> list[tuple]:
    """A list that receives the plan and the stored rows of every frame that `module` checkpoints."""
    found, cut_lineage = [], module.cut_lineage

    def recording(df):
        stored = cut_lineage(df)
        found.append((plan_of(df), stored))
        return stored

    monkeypatch.setattr(module, "cut_lineage", recording)
    return found


def plain_session(spark):
    """A session with Spark's own choice of state store and shuffle partitions."""
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    return session


def state_of(query) -> tuple[bool, int]:
    """Whether a finished stream kept its state in RocksDB, and in how many partitions."""
    state = query.lastProgress["stateOperators"][0]
    return any(name.startswith("rocksdb") for name in state["customMetrics"]), state["numShufflePartitions"]

import random
import re

import pytest

from proglens.llm import secrets
from proglens.llm.scratch import Scratch

SCHEMA = "path string, text string, blob string"
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
FINDERS = {"assign": (ASSIGN, 1, 12), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}
BASIC = (secrets.ASSIGNED, secrets.ACCESS_KEY, secrets.HEXADECIMAL)


def _expected(text, kinds=tuple(FINDERS)):
    hits = [(m.start(), place, kind, m.end()) for place, kind in enumerate(kinds) for m in FINDERS[kind][0].finditer(text or "")
            if len(m.group(FINDERS[kind][1])) >= FINDERS[kind][2]]
    return [(kind, start, end) for start, _, kind, end in sorted(hits)]


def _texts():
    """Made-up credentials in made-up texts; none was ever valid."""
    rnd = random.Random(5)
    parts = ["token", "SECRET", "Api_Key", "=", ": ", " = '", "0123456789abcdef", "deadbeef", "AKIA", "ABCDEFGHIJKLMNOP", "é🙂", " ", "\n", "passwd=short",
             "secret=token=aaaaaaaaaaaa", "token: secret: abcdefghijklmnop"]
    texts = [None, "", " ", *("".join(rnd.choices(parts, k=rnd.randint(1, 30))) for _ in range(150))]
    return [*texts, "token=0123456789abcdef " * 20_000, *[texts[9]] * 70]   # very many matches; one text in a third of all rows


def _findings(rows):
    return {r.path: [tuple(f) for f in r.findings] for r in rows}


def test_findings_equal_a_search_in_every_text(spark):
    rows = [(f"p{i}", t, "x") for i, t in enumerate(_texts())]
    found = secrets.scan_versions(spark.createDataFrame(rows, SCHEMA).repartition(6), Scratch(spark, "test").path("ledger"), BASIC)
    assert _findings(found.collect()) == {p: _expected(t) for p, t, _ in rows}
    empty = secrets.scan_versions(spark.createDataFrame([], SCHEMA), Scratch(spark, "test").path("ledger"))
    assert empty.count() == 0


def test_private_keys_and_logins_in_urls(spark):
    text = "-----BEGIN RSA PRIVATE KEY----- ftp://user:word@host http://host:80/a@b"   # made up
    row = secrets.scan_versions(spark.createDataFrame([("p", text, "")], SCHEMA), Scratch(spark, "test").path("ledger")).first()
    assert [text[f.start:f.end] for f in row.findings] == ["-----BEGIN RSA PRIVATE KEY-----", "://user:word@"]


def test_only_new_texts_and_rules_are_scanned(spark):
    ledger = Scratch(spark, "test").path("ledger")
    first = [(f"p{i}", t, "") for i, t in enumerate(_texts()[:60])]
    later = [(f"q{i}", t, "") for i, t in enumerate(_texts()[40:80])]
    seen = lambda: [(r.blob, tuple(r.rules)) for r in spark.read.parquet(ledger).select("blob", "rules").collect()]

    secrets.scan_versions(spark.createDataFrame(first, SCHEMA), ledger, BASIC[:2]).collect()
    old = seen()
    assert len(old) == len({t or "" for _, t, _ in first})
    found = secrets.scan_versions(spark.createDataFrame(later, SCHEMA), ledger, BASIC[:2]).collect()
    assert _findings(found) == {p: _expected(t, ("assign", "access")) for p, t, _ in later}
    assert len(seen()) == len({t or "" for _, t, _ in first + later})   # texts 40 to 59 were known

    before = len(seen())
    found = secrets.scan_versions(spark.createDataFrame(later, SCHEMA), ledger, BASIC).collect()
    assert _findings(found) == {p: _expected(t) for p, t, _ in later}
    added = [rules for _, rules in seen() if "hex@1" in rules]
    assert set(added) == {("hex@1",)} and len(seen()) == before + len({t or "" for _, t, _ in later})

    changed = secrets.Rule("hex", "[0-9a-f]{30,}", version=2)   # what the old version found no longer counts
    found = secrets.scan_versions(spark.createDataFrame(later, SCHEMA), ledger, (changed,)).collect()
    assert all(f.end - f.start >= 30 for r in found for f in r.findings)
    again = len(seen())
    secrets.scan_versions(spark.createDataFrame(later, SCHEMA), ledger, (changed,)).collect()
    assert len(seen()) == again


@pytest.mark.parametrize("few", [secrets.FEW, 0])
def test_only_new_texts_enter_the_ledger(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(secrets, "FEW", few)
    ledger = tmp_path / "ledger"
    # Both keys are made up for the test.
    old, new = [(1, "a " + "0f" * 10), (2, None)], [(3, "AKIA" + "X" * 16), (4, "a " + "0f" * 10)]
    scan = lambda rows: secrets.scan_versions(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), str(ledger))
    scan(old)
    found = {r.doc_id: [tuple(f) for f in r.findings] for r in scan(old + new).collect()}
    assert found == {1: [("hex", 2, 22)], 2: [], 3: [("access", 0, 20)], 4: [("hex", 2, 22)]}
    assert spark.read.parquet(str(ledger)).count() == 3
    files = set(ledger.iterdir())
    scan(new)
    assert set(ledger.iterdir()) == files

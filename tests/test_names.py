"""Name normalization and fuzzy matching on made-up student records."""

import datetime as dt

from proglens.functions.text import name_key


def test_name_key_ignores_case_space_and_normal_form(spark):
    # Made-up names: composed and decomposed accents, odd spacing and case.
    names = ["José  María", " JOSÉ maría ", "Straße", "STRASSE"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r[0] for r in df.select(name_key("n")).collect()]
    assert keys[0] == keys[1] == "josé maría"
    assert keys[2] == keys[3] == "strasse"


def test_fuzzy_matching_finds_typos_not_exact_copies(spark, tmp_path):
    from proglens.plans import students
    # Made-up change feed: a typo pair, an exact-copy pair and an unrelated child.
    d = dt.date(2010, 1, 2)
    t = dt.datetime(2019, 1, 1)
    rows = [(1, 100, "I", t, "Maria", "Gonzalez", d), (2, 101, "I", t, "Maira", "Gonzalez", d),
            (3, 102, "I", t, "maria", " GONZALEZ", d), (4, 103, "I", t, "Peter", "Novak", d)]
    full = [r + ("F", "HISPANIC", "Spanish", False, False, None) for r in rows]
    schema = ("update_id long, student_id long, op string, updated_at timestamp_ntz, first_name string, "
              "last_name string, birth_date date, gender string, ethnicity string, home_language string, "
              "sped boolean, econ_disadv boolean, us_entry_date date")
    spark.createDataFrame(full, schema).write.parquet(str(tmp_path / "student_updates.parquet"))
    got = {(r.student_id_a, r.student_id_b) for r in students.fuzzy_student_matching(spark, str(tmp_path)).collect()}
    assert got == {(100, 101), (101, 102)}
    exact = {(r.student_id_a, r.student_id_b) for r in students.duplicate_student_ids(spark, str(tmp_path)).collect()}
    assert exact == {(100, 102)}


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_edit_distance_join_matches_all_pairs(spark):
    import random

    from proglens.operators.similarity import within_edits
    rng = random.Random(7)
    # Made-up strings over a small alphabet so that many pairs are close; empty,
    # one-letter, repeated and non-ASCII values included.
    rows = [(g, "".join(rng.choice("abcé") for _ in range(rng.randint(0, 9)))) for g in range(3) for _ in range(120)]
    rows += [(0, ""), (0, "a"), (1, "abcabc"), (1, "abcabc"), (2, None)]
    df = spark.createDataFrame(rows, "g int, t string")
    for k in (1, 2):
        got = {(r.g, r.text_a, r.text_b, r.edit_distance) for r in within_edits(df, ["g"], "t", k).collect()}
        values = {(g, t) for g, t in rows if t is not None}
        expect = set()
        for g, a in values:
            for h, b in values:
                if g == h and a < b and _levenshtein(a, b) <= k:
                    expect.add((g, a, b, _levenshtein(a, b)))
        assert got == expect, k


def test_fuzzy_matching_matches_brute_force(spark, tmp_path):
    import random
    import unicodedata

    from proglens.plans import students
    rng = random.Random(11)
    # Made-up change feed: names with typos, accent variants, case and spacing
    # noise, shared birth dates, exact copies under second ids and a delete.
    base = ["María", "Mario", "Marta", "José", "Josef", "Ana", "Anna", "Lee", "Li", "Nguyễn", "Nguyen", "Zoë"]
    births = [dt.date(2010, 1, 2), dt.date(2011, 5, 6)]
    t = dt.datetime(2019, 1, 1)
    rows, uid = [], 0
    for sid in range(1, 161):
        first, last = rng.choice(base), rng.choice(base)
        if rng.random() < 0.3:
            pos = rng.randrange(len(first))
            first = first[:pos] + rng.choice("aeiouxy") + first[pos + 1:]
        if rng.random() < 0.2:
            first = unicodedata.normalize("NFD", first)
        if rng.random() < 0.2:
            last = "  " + last.upper() + " "
        uid += 1
        rows.append((uid, sid, "I", t, first, last, rng.choice(births)))
    uid += 1
    rows.append((uid, 5, "D", t + dt.timedelta(days=1), None, None, None))
    full = [r + ("F", None, None, False, False, None) for r in rows]
    schema = ("update_id long, student_id long, op string, updated_at timestamp_ntz, first_name string, "
              "last_name string, birth_date date, gender string, ethnicity string, home_language string, "
              "sped boolean, econ_disadv boolean, us_entry_date date")
    spark.createDataFrame(full, schema).write.parquet(str(tmp_path / "student_updates.parquet"))

    def collapse(v):
        return " ".join(p for p in v.split(" ") if p)

    def loose(v):
        d = unicodedata.normalize("NFKD", collapse(v))
        return "".join(c for c in d if not unicodedata.combining(c)).casefold()

    def key(v):
        return unicodedata.normalize("NFC", collapse(v)).casefold()

    live = {r[1]: r for r in rows if r[1] != 5}
    expect = set()
    for a, ra in live.items():
        for b, rb in live.items():
            if a < b and ra[6] == rb[6]:
                if (key(ra[4]), key(ra[5])) == (key(rb[4]), key(rb[5])):
                    continue
                d = _levenshtein(f"{loose(ra[4])} {loose(ra[5])}", f"{loose(rb[4])} {loose(rb[5])}")
                if d <= students.FUZZY_MAX_EDITS:
                    expect.add((a, b, ra[6], d))
    got = {tuple(r) for r in students.fuzzy_student_matching(spark, str(tmp_path)).collect()}
    assert expect and got == expect


def test_status_at_test_date_matches_brute_force(spark, tmp_path):
    import random

    from proglens.plans import students
    from proglens.sources.schemas import STUDENT_UPDATES, TEST_RESULTS
    rng = random.Random(5)
    day = dt.datetime(2019, 3, 1)
    # Made-up feed and results: one student holds most rows; times collide
    # on purpose, a feed row repeats, and some changes are deletes.
    students_ = [1] * 8 + [2, 3]
    updates, uid = [], 0
    for _ in range(60):
        uid += 1
        sid = rng.choice(students_)
        op = rng.choice(["I", "U", "U", "d "])
        lang = None if op.strip().upper() == "D" else rng.choice([" Spanish", "somali ", "Arabic"])
        updates.append((uid, sid, op, day + dt.timedelta(days=rng.randint(0, 20)), None, None, None, None, None,
                        lang, rng.choice([True, False]), None, None))
    updates.append(updates[3])
    tests = []
    for rid in range(1, 81):
        sid = rng.choice(students_ + [4])
        done = day + dt.timedelta(days=rng.randint(-2, 22))
        row = {f.name: None for f in TEST_RESULTS.fields}
        row.update(result_id=rid, student_id=sid, test_year=2019, completed_at=done, loaded_at=day,
                   test_type="SUMMATIVE", score_status="SCORED", source_file="f")
        tests.append(tuple(row[f.name] for f in TEST_RESULTS.fields))
    spark.createDataFrame(updates, STUDENT_UPDATES).write.parquet(str(tmp_path / "student_updates.parquet"))
    spark.createDataFrame(tests, TEST_RESULTS).write.parquet(str(tmp_path / "test_results.parquet"))
    names = [f.name for f in TEST_RESULTS.fields]
    expect = set()
    for t in tests:
        r = dict(zip(names, t))
        before = [u for u in set(updates) if u[1] == r["student_id"] and u[3] <= r["completed_at"]]
        eff = max(before, key=lambda u: (u[3], u[0]), default=None)
        live = eff is not None and eff[2].strip().upper() != "D"
        expect.add((r["result_id"], r["student_id"], eff[0] if eff else None, eff[10] if live else None, None, None,
                    eff[9].strip() if live and eff[9] is not None else None))
    got = {tuple(x) for x in students.status_at_test_date(spark, str(tmp_path)).collect()}
    assert got == expect

"""Probabilistic linkage on planted duplicates."""

import datetime as dt
import random

from proglens.operators import linkage
from proglens.operators.scan import number_sorted, number_within
from proglens.plans import students
from tests.support import plan_of

SCHEMA = "id long, first_name string, last_name string, birth_date date, gender string, home_language string"


def _link(spark, rows):
    return linkage.link_records(spark.createDataFrame(rows, SCHEMA), "id", students.LINKED_FIELDS, students.LINKED_ORDERS)


def test_planted_duplicates_are_found(spark):
    # All people are made up for the test.
    draw = random.Random(4)
    name = lambda: "".join(draw.choice("bdgklmnrst") + draw.choice("aeiou") for _ in range(3))
    firsts, lasts = [name() for _ in range(300)], [name() for _ in range(800)]
    people = [[i, draw.choice(firsts), draw.choice(lasts), dt.date(2003, 1, 1) + dt.timedelta(draw.randrange(4000)), draw.choice("FM"),
               draw.choice(["A", "A", "B", "C", None])] for i in range(5000)]
    faults = [(1, lambda v: "x" + v[1:]), (2, lambda v: v[:-1]), (2, lambda v: name()), (1, lambda v: None), (5, lambda v: "D"),
              (3, lambda v: v.replace(day=v.day % 9 + 1) if v.day < 10 else v.replace(day=v.day - 10 or 20))]
    for i in range(300):
        copy, (field, spoil) = [10_000 + i, *people[i][1:]], faults[i % len(faults)]
        copy[field] = spoil(copy[field])
        people.append(copy)
    links, weights = _link(spark, people)
    found, planted = {(r.id_a, r.id_b) for r in links.collect()}, {(i, 10_000 + i) for i in range(300)}
    assert len(found & planted) >= 0.95 * len(planted) and len(found & planted) >= 0.95 * len(found)
    assert weights.evidence[2, linkage.EQUAL] > weights.evidence[0, linkage.EQUAL] > weights.evidence[3, linkage.EQUAL] > 0
    assert abs(weights.same[1, linkage.DIFFERENT] - 1 / 6) < 0.05


def test_no_records_give_no_links(spark):
    assert _link(spark, [])[0].count() == 0


def test_exact_duplicates_of_the_feed_are_among_the_probable_ones(spark, sf001):
    exact = {r[:2] for r in students.duplicate_student_ids(spark, sf001).collect()}
    found = {r[:2] for r in students.probable_duplicate_students(spark, sf001).collect()}
    assert exact and len(exact & found) >= 0.95 * len(exact) and len(found) < 2 * len(exact)


def test_places_have_no_gaps(spark):
    rows = spark.range(900).selectExpr("id", "least(id % 3, 1) AS g", "id * 7 % 900 AS v")
    assert all(r.place == r.v for r in number_sorted(rows, ["v"], "place").collect())
    assert sorted((r.g, r.place) for r in number_within(rows, ["g"], "id", "place").collect()) == \
        [(0, i) for i in range(300)] + [(1, i) for i in range(600)]


def test_neighbours_meet_across_blocks_without_a_self_join(spark, monkeypatch):
    monkeypatch.setattr(linkage, "BLOCK", 7, raising=False)
    n, window = 40, 4
    records = spark.range(n).selectExpr("id", "lpad(string(id), 2, '0') AS name", "id % 2 AS side")
    pairs = linkage._neighbours(records, "id", {"name": None, "side": None}, [("name",)], window)
    expected = [(a, b) for a in range(n) for b in range(a + 1, min(n, a + window + 1))]
    rows = pairs.collect()
    assert sorted((r.id_a, r.id_b) for r in rows if not r.by_chance) == expected
    assert sum(r.by_chance for r in rows) == len(expected)
    assert "Join [order" not in plan_of(pairs)
    assert all(r.pattern == (linkage.DIFFERENT if (r.id_a + r.id_b) % 2 else linkage.EQUAL) for r in rows)

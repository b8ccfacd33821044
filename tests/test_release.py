"""Released files: rare combinations are generalized or withheld, ids cannot be traced."""

from collections import Counter

from proglens.plans.release import deidentified_research_file, generalize, protect_cells


def test_generalize_matches_brute_force(spark):
    rows = []
    for district, ethnicity, sped, n in [(1, "A", True, 12), (2, "A", True, 4), (3, "A", True, 6), (4, "A", True, 1),
                                         (5, "B", True, 9), (6, None, True, 3), (None, "C", None, 10), (7, "D", False, 9)]:
        rows += [(len(rows) + i, 2019, 3, district, ethnicity, sped) for i in range(n)]
    df = spark.createDataFrame(rows, "student_id long, test_year int, grade int, district_id long, ethnicity string, sped boolean")

    left, expected = [r[1:] for r in rows], []
    for blank in (None, 2, 3):   # positions of district and ethnicity
        if blank is not None:
            left = [tuple(None if i == blank else v for i, v in enumerate(r)) for r in left]
        count = Counter(left)
        expected += [r for r in left if count[r] >= 10]
        left = [r for r in left if count[r] < 10]
    found = [tuple(r)[1:] for r in generalize(df).select(df.columns).collect()]
    assert Counter(found) == Counter(expected)
    assert left   # some rows were too rare in every form


def test_protection_hides_the_smallest_shown_cell(spark):
    upper = spark.createDataFrame([(1, 50, None), (2, 9, "SMALL"), (3, 60, None), (4, 5, "SMALL")],
                                  "district_id long, n long, hidden_as string")
    lower = spark.createDataFrame(
        [(1, 10, 5, "SMALL"), (1, 11, 20, None), (1, 12, 20, None), (2, 20, 30, None), (2, 21, 40, None),
         (3, 30, 5, "SMALL"), (3, 31, 5, "SMALL"), (3, 32, 50, None), (4, 40, 5, "SMALL")],
        "district_id long, school_id long, n long, hidden_as string")
    out = protect_cells(upper, lower, ["district_id"], "school_id")
    assert {r.school_id for r in out.where("hidden_as = 'PROTECTING'").collect()} == {11, 20}
    assert out.count() == 9


def test_research_ids_follow_the_key(spark, sf001):
    first = [r.research_id for r in deidentified_research_file(spark, sf001, "one").collect()]
    again = [r.research_id for r in deidentified_research_file(spark, sf001, "one").collect()]
    other = [r.research_id for r in deidentified_research_file(spark, sf001).collect()]
    assert sorted(first) == sorted(again)
    assert len(first) == len(other) and not set(first) & set(other)
    assert max(Counter(first).values()) > 1   # years of one student stay linked

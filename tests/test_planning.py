"""Common paths against a count of every subsequence; re-deliveries that complete a record."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from proglens.plans import planning
from proglens.plans.common import inputs, representative


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_common_paths_are_all_frequent_subsequences(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    inp, steps = inputs(spark, data_dir), defaultdict(dict)
    for r in representative(inp).select("student_id", "test_year", "level").collect():
        steps[r.student_id][r.test_year] = f"L{r.level}"
    for r in inp.enrollments.where("upper(trim(el_status)) = 'RFEP'").collect():
        steps[r.student_id][r.school_year] = "RFEP"
    counts: Counter = Counter()
    for own in steps.values():
        path = [own[y] for y in sorted(own)]
        counts.update({p for n in range(1, len(path) + 1) for p in combinations(path, n)})
    expected = {(">".join(p), len(p), n, n * 10000 // len(steps)) for p, n in counts.items() if n * 100 >= len(steps)}
    assert {tuple(r) for r in planning.common_student_paths(spark, data_dir).collect()} == expected

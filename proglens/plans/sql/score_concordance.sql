WITH {reps},
c AS (SELECT test_year, grade, overall_ss AS ss, count(*)::BIGINT AS k FROM reps GROUP BY ALL),
s AS (SELECT *, (sum(k) OVER (PARTITION BY test_year, grade ORDER BY ss))::BIGINT AS upto,
             (sum(k) OVER (PARTITION BY test_year, grade))::BIGINT AS total FROM c)
SELECT a.test_year AS from_year, a.grade, a.ss AS from_ss, a.k AS n,
       b.ss - 0.5 + ((2 * a.upto - a.k) * b.total / (2.0 * a.total) - (b.upto - b.k)) / b.k AS linked_ss
FROM s a JOIN s b ON b.test_year = a.test_year + 1 AND b.grade = a.grade
WHERE (2 * a.upto - a.k) * b.total <= 2 * a.total * b.upto
QUALIFY row_number() OVER (PARTITION BY a.test_year, a.grade, a.ss ORDER BY b.ss) = 1

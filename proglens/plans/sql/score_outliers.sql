WITH {reps},
d AS (SELECT student_id, test_year, grade, overall_ss - prior_ss AS delta FROM pairs WHERE prior_ss IS NOT NULL),
s AS (SELECT test_year, grade, avg(delta) AS mu, stddev_pop(delta) AS sd FROM d GROUP BY ALL)
SELECT student_id, test_year, grade, delta, (delta - mu) / sd AS z FROM d JOIN s USING (test_year, grade)
WHERE sd > 0 AND abs((delta - mu) / sd) > 3

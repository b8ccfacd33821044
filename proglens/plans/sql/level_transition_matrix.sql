WITH {reps}
SELECT test_year, prior_level, level, count(*) AS n_students
FROM pairs WHERE prior_level IS NOT NULL AND level IS NOT NULL
GROUP BY test_year, prior_level, level

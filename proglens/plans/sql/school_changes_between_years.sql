WITH {reps}
SELECT test_year, prior_school_id, school_id, count(*) AS n_students FROM pairs
WHERE prior_school_id IS NOT NULL AND school_id IS NOT NULL AND prior_school_id <> school_id GROUP BY ALL

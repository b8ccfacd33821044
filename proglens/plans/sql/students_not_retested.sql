WITH {reps}
SELECT student_id, school_id AS prior_school_id, level AS prior_level FROM reps
WHERE test_year = 2018 AND student_id NOT IN (SELECT student_id FROM reps WHERE test_year = 2019)

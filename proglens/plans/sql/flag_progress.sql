WITH {reps}
SELECT student_id, test_year, school_id, level, prior_level, met FROM flags

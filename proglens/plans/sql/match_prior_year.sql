WITH {reps}
SELECT student_id, test_year, school_id, level, prior_level, prior_school_id FROM pairs

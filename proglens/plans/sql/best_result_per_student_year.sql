WITH {reps}
SELECT student_id, test_year, result_id, school_id, grade, completed_at, overall_ss FROM reps

WITH {reps}
SELECT student_id,
       CAST(count(*) AS INTEGER) AS n_years,
       arg_min(level, test_year) AS first_level,
       arg_max(level, test_year) AS last_level,
       list({'test_year': test_year, 'school_id': school_id, 'level': level, 'overall_ss': overall_ss}
            ORDER BY test_year) AS history
FROM reps
GROUP BY student_id

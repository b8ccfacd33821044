SELECT 'UNKNOWN_SCHOOL' AS kind, school_id AS ref_id, count(*) AS n_rows FROM test_results
WHERE school_id IS NOT NULL AND school_id NOT IN (SELECT school_id FROM schools) GROUP BY ALL
UNION ALL
SELECT 'UNKNOWN_STUDENT', student_id, count(*) FROM test_results
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student_updates) GROUP BY ALL
UNION ALL
SELECT 'UNKNOWN_RESULT', result_id, count(*) FROM score_corrections
WHERE result_id NOT IN (SELECT result_id FROM test_results) GROUP BY ALL

WITH i AS (SELECT * FROM test_results WHERE upper(trim(test_type)) = 'INITIAL' AND student_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1),
s AS (SELECT student_id, max(test_year) AS last_sum FROM test_results WHERE upper(trim(test_type)) = 'SUMMATIVE' AND student_id IS NOT NULL GROUP BY ALL)
SELECT test_year, overall_level, count(*) AS n_tests, count(DISTINCT student_id) AS n_students,
       count(DISTINCT CASE WHEN last_sum >= test_year THEN student_id END) AS n_later_summative
FROM i LEFT JOIN s USING (student_id) GROUP BY ALL

WITH e AS (SELECT DISTINCT school_id, school_year, student_id FROM enrollments WHERE upper(trim(el_status)) = 'EL'),
t AS (SELECT DISTINCT school_id, test_year AS school_year, student_id FROM test_results
      WHERE upper(trim(test_type)) = 'SUMMATIVE' AND student_id IS NOT NULL AND school_id IS NOT NULL)
SELECT school_id, school_year,
       count(*) FILTER (WHERE e.student_id IS NOT NULL AND t.student_id IS NOT NULL) AS n_both,
       count(*) FILTER (WHERE t.student_id IS NULL) AS n_enrolled_only,
       count(*) FILTER (WHERE e.student_id IS NULL) AS n_tested_only
FROM e FULL JOIN t USING (school_id, school_year, student_id) GROUP BY ALL

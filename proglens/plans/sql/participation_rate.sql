WITH r AS (SELECT DISTINCT school_id, student_id FROM enrollments
           WHERE school_year = 2019 AND upper(trim(el_status)) = 'EL' AND entry_date <= DATE '2019-03-15'
             AND (exit_date IS NULL OR exit_date >= DATE '2019-03-15')),
t AS (SELECT DISTINCT student_id FROM test_results WHERE test_year = 2019 AND upper(trim(test_type)) = 'SUMMATIVE'
        AND upper(trim(score_status)) <> 'NOT_TESTED' AND student_id IS NOT NULL)
SELECT school_id, count(*) AS n_enrolled, count(t.student_id) AS n_tested, count(t.student_id) * 10000 // count(*) AS rate_bp
FROM r LEFT JOIN t USING (student_id) GROUP BY school_id

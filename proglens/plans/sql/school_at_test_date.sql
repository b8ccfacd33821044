WITH f AS (SELECT * FROM test_results WHERE student_id IS NOT NULL AND completed_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1),
r AS (SELECT * FROM f WHERE student_id IS NOT NULL AND completed_at IS NOT NULL),
e AS (SELECT DISTINCT * FROM enrollments WHERE entry_date IS NOT NULL AND (exit_date IS NULL OR exit_date >= entry_date)),
m AS (SELECT r.result_id, e.school_id AS enrolled FROM r JOIN e ON e.student_id = r.student_id AND e.school_year = r.test_year
        AND e.entry_date <= CAST(r.completed_at AS DATE) AND (e.exit_date IS NULL OR e.exit_date >= CAST(r.completed_at AS DATE))
      QUALIFY row_number() OVER (PARTITION BY r.result_id ORDER BY e.entry_date DESC, e.enrollment_id DESC) = 1)
SELECT r.result_id, r.student_id, r.school_id AS tested_school_id, m.enrolled AS enrolled_school_id,
       coalesce(r.school_id = m.enrolled, false) AS same_school
FROM r LEFT JOIN m USING (result_id)

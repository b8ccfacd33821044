WITH gone AS (
  SELECT student_id FROM (SELECT student_id, op, row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) AS place
                          FROM student_updates) WHERE place = 1 AND upper(trim(op)) = 'D'),
owned AS (SELECT DISTINCT student_id, result_id FROM test_results JOIN gone USING (student_id)),
erased AS (
  SELECT student_id, 'student_updates' AS table_name FROM student_updates JOIN gone USING (student_id)
  UNION ALL SELECT student_id, 'enrollments' FROM enrollments JOIN gone USING (student_id)
  UNION ALL SELECT student_id, 'academic_results' FROM academic_results JOIN gone USING (student_id)
  UNION ALL SELECT owned.student_id, 'test_results' FROM test_results JOIN owned USING (result_id)
  UNION ALL SELECT student_id, 'score_corrections' FROM score_corrections JOIN owned USING (result_id))
SELECT student_id, table_name, count(*) AS n_erased FROM erased GROUP BY ALL

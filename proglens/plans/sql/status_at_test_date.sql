WITH f AS (SELECT * FROM test_results WHERE student_id IS NOT NULL AND completed_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1),
r AS (SELECT result_id, student_id, completed_at FROM f WHERE student_id IS NOT NULL AND completed_at IS NOT NULL),
u AS (SELECT DISTINCT * FROM student_updates),
m AS (SELECT r.result_id, u.* FROM r JOIN u ON u.student_id = r.student_id AND u.updated_at <= r.completed_at
      QUALIFY row_number() OVER (PARTITION BY r.result_id ORDER BY u.updated_at DESC, u.update_id DESC) = 1)
SELECT r.result_id, r.student_id, m.update_id,
       CASE WHEN upper(trim(m.op)) <> 'D' THEN m.sped END AS sped,
       CASE WHEN upper(trim(m.op)) <> 'D' THEN m.econ_disadv END AS econ_disadv,
       CASE WHEN upper(trim(m.op)) <> 'D' THEN m.ethnicity END AS ethnicity,
       CASE WHEN upper(trim(m.op)) <> 'D' THEN trim(m.home_language) END AS home_language
FROM r LEFT JOIN m USING (result_id)

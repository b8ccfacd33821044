WITH {reps}, {corr},
recs AS (SELECT * FROM corrected WHERE upper(trim(test_type)) = 'SUMMATIVE' AND student_id IS NOT NULL),
chosen AS (
  SELECT r.*, cuts.level FROM recs r JOIN cuts
    ON cuts.test_year = r.test_year AND cuts.grade = r.g AND r.overall_ss BETWEEN cuts.min_ss AND cuts.max_ss
  WHERE upper(trim(r.score_status)) = 'SCORED'
  QUALIFY row_number() OVER (PARTITION BY r.student_id, r.test_year ORDER BY r.completed_at DESC NULLS LAST, r.result_id DESC) = 1
),
testers AS (SELECT student_id, arg_max(school_id, result_id) AS any_school FROM recs WHERE test_year = 2019 GROUP BY student_id),
d AS (
  SELECT t.student_id, CASE WHEN c.student_id IS NOT NULL THEN c.school_id ELSE t.any_school END AS school_id,
         CASE WHEN c.student_id IS NULL THEN 'NO_VALID_2019' WHEN p.student_id IS NULL THEN 'NO_PRIOR' ELSE 'COUNTED' END AS reason
  FROM testers t
  LEFT JOIN (SELECT * FROM chosen WHERE test_year = 2019) c USING (student_id)
  LEFT JOIN (SELECT * FROM chosen WHERE test_year = 2018) p USING (student_id)
)
SELECT school_id, reason, count(DISTINCT student_id) AS n_students FROM d GROUP BY ALL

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
  SELECT t.student_id, coalesce2019.school_id AS chosen_school, t.any_school, p.level AS level_2018,
         coalesce2019.level AS level_2019, coalesce2019.student_id IS NOT NULL AS has_cur
  FROM testers t
  LEFT JOIN (SELECT * FROM chosen WHERE test_year = 2019) coalesce2019 USING (student_id)
  LEFT JOIN (SELECT * FROM chosen WHERE test_year = 2018) p USING (student_id)
)
SELECT student_id, CASE WHEN has_cur THEN chosen_school ELSE any_school END AS school_id,
       level_2018, level_2019,
       has_cur AND level_2018 IS NOT NULL AS counted,
       CASE WHEN has_cur AND level_2018 IS NOT NULL THEN level_2019 > level_2018 OR level_2019 = 4 END AS met,
       CASE WHEN NOT has_cur THEN 'NO_VALID_2019' WHEN level_2018 IS NULL THEN 'NO_PRIOR' END AS reason
FROM d

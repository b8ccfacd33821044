-- Shared prefix: representative record per student and year (not a query by itself).
cuts AS (SELECT DISTINCT test_year, grade, level, min_ss, max_ss FROM cut_scores),
raw AS (
  SELECT *, CASE WHEN upper(trim(grade)) IN ('K', 'KN') THEN 0
                 WHEN regexp_full_match(upper(trim(grade)), '[0-9]+')
                      AND TRY_CAST(upper(trim(grade)) AS INT) BETWEEN 0 AND 12
                 THEN TRY_CAST(upper(trim(grade)) AS INT) END AS g
  FROM test_results
),
cand AS (
  SELECT raw.*, cuts.level FROM raw JOIN cuts
    ON cuts.test_year = raw.test_year AND cuts.grade = raw.g
   AND raw.overall_ss BETWEEN cuts.min_ss AND cuts.max_ss
  WHERE upper(trim(test_type)) = 'SUMMATIVE' AND upper(trim(score_status)) = 'SCORED'
    AND student_id IS NOT NULL
),
reps AS (
  SELECT * EXCLUDE (grade), g AS grade FROM cand
  QUALIFY row_number() OVER (PARTITION BY student_id, test_year
                             ORDER BY completed_at DESC NULLS LAST, result_id DESC, loaded_at) = 1
),
pairs AS (
  SELECT r.*, p.level AS prior_level, p.school_id AS prior_school_id, p.overall_ss AS prior_ss
  FROM reps r LEFT JOIN reps p ON p.student_id = r.student_id AND p.test_year = r.test_year - 1
),
flags AS (
  SELECT *, CASE WHEN prior_level IS NULL OR level IS NULL THEN NULL
                 ELSE level > prior_level OR level = 4 END AS met
  FROM pairs
)

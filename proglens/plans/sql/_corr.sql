-- Shared prefix (after _reps): corrections applied to the first copy of each result.
dec AS (
  SELECT result_id, correction_id, upper(trim(action)) AS action, new_overall_ss, new_level
  FROM score_corrections
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
corrected AS (
  SELECT raw.* REPLACE (
           CASE WHEN dec.action = 'INVALIDATE' THEN 'INVALIDATED' ELSE raw.score_status END AS score_status,
           CASE WHEN dec.action = 'RESCORE' THEN dec.new_overall_ss ELSE raw.overall_ss END AS overall_ss,
           CASE WHEN dec.action = 'RESCORE' THEN dec.new_level ELSE raw.overall_level END AS overall_level),
         dec.correction_id IS NOT NULL AS corrected, dec.correction_id AS last_correction_id
  FROM (SELECT * FROM raw
        QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1) raw LEFT JOIN dec USING (result_id)
),
ind_reps AS (
  SELECT c.*, cuts.level FROM corrected c JOIN cuts
    ON cuts.test_year = c.test_year AND cuts.grade = c.g AND c.overall_ss BETWEEN cuts.min_ss AND cuts.max_ss
  WHERE upper(trim(c.test_type)) = 'SUMMATIVE' AND upper(trim(c.score_status)) = 'SCORED'
    AND c.student_id IS NOT NULL AND c.school_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.student_id, c.test_year
                             ORDER BY c.completed_at DESC NULLS LAST, c.result_id DESC) = 1
),
ind_students AS (
  SELECT a.student_id, a.school_id, b.level AS level_2018, a.level AS level_2019,
         a.level > b.level OR a.level = 4 AS met
  FROM ind_reps a JOIN ind_reps b ON a.student_id = b.student_id AND a.test_year = 2019 AND b.test_year = 2018
),
school_ind AS (
  SELECT school_id, district_id, count(*) AS n0, count_if(met) AS m0
  FROM ind_students JOIN (SELECT DISTINCT school_id, district_id FROM schools) USING (school_id)
  GROUP BY school_id, district_id
),
published AS (
  SELECT school_id, district_id, n0 AS n, m0 AS n_met, (m0 * 10000) // n0 AS rate_bp FROM school_ind WHERE n0 >= 10
)

WITH f AS (
  SELECT * FROM test_results WHERE loaded_at <= TIMESTAMP '2019-07-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1
),
dec AS (
  SELECT result_id, upper(trim(action)) AS action, new_overall_ss, new_level FROM score_corrections
  WHERE corrected_at <= TIMESTAMP '2019-07-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT result_id, student_id, test_year,
       CASE WHEN action = 'INVALIDATE' THEN 'INVALIDATED' ELSE upper(trim(score_status)) END AS score_status,
       CASE WHEN action = 'RESCORE' THEN new_overall_ss ELSE overall_ss END AS overall_ss,
       CASE WHEN action = 'RESCORE' THEN new_level ELSE overall_level END AS overall_level, loaded_at
FROM f LEFT JOIN dec USING (result_id)

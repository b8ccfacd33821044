WITH feed AS (
  SELECT DISTINCT result_id, correction_id, upper(trim(action)) AS action, new_overall_ss, corrected_at
  FROM score_corrections
)
SELECT result_id,
       CAST(count(*) AS INTEGER) AS n_corrections,
       arg_max(action, (corrected_at, correction_id)) AS final_action,
       list({'correction_id': correction_id, 'action': action, 'new_overall_ss': new_overall_ss,
             'corrected_at': corrected_at} ORDER BY corrected_at, correction_id) AS history
FROM feed
GROUP BY result_id

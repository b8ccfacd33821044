WITH {reps}, {corr}
SELECT result_id, score_status, overall_ss, overall_level, corrected, last_correction_id FROM corrected

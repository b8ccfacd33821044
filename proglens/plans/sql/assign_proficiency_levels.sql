WITH {reps},
firsts AS (
  SELECT * FROM raw WHERE upper(trim(test_type)) = 'SUMMATIVE' AND overall_ss IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1
)
SELECT f.result_id, f.test_year, f.g AS grade, f.overall_ss, c.level, f.overall_level AS vendor_level
FROM firsts f LEFT JOIN cuts c
  ON c.test_year = f.test_year AND c.grade = f.g AND f.overall_ss BETWEEN c.min_ss AND c.max_ss

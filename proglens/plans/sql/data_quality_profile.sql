WITH l AS (
  SELECT test_year, 'listening_ss' AS column_name, listening_ss AS v FROM test_results
  UNION ALL SELECT test_year, 'speaking_ss' AS column_name, speaking_ss AS v FROM test_results
  UNION ALL SELECT test_year, 'reading_ss' AS column_name, reading_ss AS v FROM test_results
  UNION ALL SELECT test_year, 'writing_ss' AS column_name, writing_ss AS v FROM test_results
  UNION ALL SELECT test_year, 'overall_ss' AS column_name, overall_ss AS v FROM test_results
  UNION ALL SELECT test_year, 'overall_level' AS column_name, overall_level AS v FROM test_results
)
SELECT test_year, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
       min(v) AS min_value, max(v) AS max_value
FROM l GROUP BY ALL

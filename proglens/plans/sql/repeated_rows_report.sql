WITH a AS (SELECT test_year, count(*) AS n_rows, count(DISTINCT result_id) AS n_results FROM test_results GROUP BY ALL),
d AS (SELECT test_year, count(*) AS k FROM (SELECT DISTINCT * FROM test_results) GROUP BY ALL),
r AS (SELECT test_year, count(*) AS n_redelivered FROM (SELECT test_year, result_id FROM test_results GROUP BY ALL HAVING count(DISTINCT loaded_at) >= 2) GROUP BY ALL)
SELECT a.test_year, n_rows, n_results, n_rows - k AS n_exact_extra, coalesce(n_redelivered, 0) AS n_redelivered
FROM a JOIN d USING (test_year) LEFT JOIN r USING (test_year)

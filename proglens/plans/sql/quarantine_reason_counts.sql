WITH {load}
SELECT source_file, reason, count(*) AS n_rows, count(DISTINCT result_id) AS n_results
FROM checked WHERE reason IS NOT NULL GROUP BY ALL

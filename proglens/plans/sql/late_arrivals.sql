WITH f AS (SELECT result_id, school_id, test_year, loaded_at FROM test_results
           QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1),
g AS (SELECT *, make_timestamp(test_year, 7, 1, 0, 0, 0) AS cutoff FROM f)
SELECT test_year, school_id, count(*) AS n_records, count_if(loaded_at > cutoff) AS n_late,
       CAST(max(CASE WHEN loaded_at > cutoff THEN floor(epoch(loaded_at - cutoff) / 86400) END) AS INT) AS max_days_late
FROM g GROUP BY ALL

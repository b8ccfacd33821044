WITH f AS (SELECT * FROM test_results WHERE upper(trim(test_type)) = 'SUMMATIVE' AND completed_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1)
SELECT school_id, CAST(completed_at AS DATE) AS day, count(*) AS n_tests, count_if(upper(trim(score_status)) = 'SCORED') AS n_scored
FROM f GROUP BY ALL

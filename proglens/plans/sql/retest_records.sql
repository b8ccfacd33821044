WITH {reps},
s AS (SELECT * FROM raw WHERE upper(trim(test_type)) = 'SUMMATIVE' AND student_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1),
g AS (SELECT student_id, test_year, count(*) AS n_records, count_if(upper(trim(score_status)) = 'SCORED') AS n_scored,
             count(completed_at) > count(DISTINCT completed_at) AS same_time
      FROM s GROUP BY ALL HAVING count(*) >= 2)
SELECT g.student_id, g.test_year, n_records, n_scored, reps.result_id AS chosen_result_id, same_time
FROM g LEFT JOIN reps USING (student_id, test_year)

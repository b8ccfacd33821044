WITH {reps}, {corr},
raw_c AS (SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1),
f2 AS (SELECT *, CASE WHEN upper(trim(grade)) IN ('K', 'KN') THEN 0
                 WHEN regexp_full_match(upper(trim(grade)), '[0-9]{1,4}') AND TRY_CAST(upper(trim(grade)) AS INT) BETWEEN 0 AND 12
                 THEN TRY_CAST(upper(trim(grade)) AS INT) END AS g2
       FROM test_results WHERE loaded_at <= TIMESTAMP '2019-07-01 00:00:00'
       QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1),
dec2 AS (SELECT result_id, upper(trim(action)) AS action, new_overall_ss FROM score_corrections
         WHERE corrected_at <= TIMESTAMP '2019-07-01 00:00:00'
         QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY corrected_at DESC, correction_id DESC) = 1),
c2 AS (SELECT f2.* REPLACE (CASE WHEN action = 'INVALIDATE' THEN 'INVALIDATED' ELSE score_status END AS score_status,
                            CASE WHEN action = 'RESCORE' THEN new_overall_ss ELSE overall_ss END AS overall_ss)
       FROM f2 LEFT JOIN dec2 USING (result_id)),
r2 AS (SELECT c2.*, cuts.level FROM c2 JOIN cuts ON cuts.test_year = c2.test_year AND cuts.grade = c2.g2
         AND c2.overall_ss BETWEEN cuts.min_ss AND cuts.max_ss
       WHERE upper(trim(test_type)) = 'SUMMATIVE' AND upper(trim(score_status)) = 'SCORED' AND student_id IS NOT NULL AND school_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY student_id, c2.test_year ORDER BY completed_at DESC NULLS LAST, result_id DESC) = 1),
s2 AS (SELECT a.school_id, a.level > b.level OR a.level = 4 AS met FROM r2 a JOIN r2 b
         ON a.student_id = b.student_id AND a.test_year = 2019 AND b.test_year = 2018),
i2 AS (SELECT school_id, count(*) AS n0, count_if(met) AS m0 FROM s2 JOIN (SELECT DISTINCT school_id FROM schools) USING (school_id) GROUP BY ALL),
cut AS (SELECT school_id, CASE WHEN n0 >= 10 THEN n0 END AS n, CASE WHEN n0 >= 10 THEN m0 END AS m,
               CASE WHEN n0 >= 10 THEN m0 * 10000 // n0 END AS r, n0 < 10 AS sup FROM i2),
fin AS (SELECT school_id, CASE WHEN n0 >= 10 THEN n0 END AS n, CASE WHEN n0 >= 10 THEN m0 END AS m,
               CASE WHEN n0 >= 10 THEN m0 * 10000 // n0 END AS r, n0 < 10 AS sup FROM school_ind)
SELECT coalesce(cut.school_id, fin.school_id) AS school_id, cut.n AS n_cutoff, cut.r AS rate_cutoff, cut.sup AS suppressed_cutoff,
       fin.n AS n_final, fin.r AS rate_final, fin.sup AS suppressed_final
FROM cut FULL JOIN fin USING (school_id)
WHERE cut.n IS DISTINCT FROM fin.n OR cut.m IS DISTINCT FROM fin.m OR cut.r IS DISTINCT FROM fin.r OR cut.sup IS DISTINCT FROM fin.sup

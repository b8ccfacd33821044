WITH {reps}, {corr},
d AS (SELECT district_id, count(*) AS n0, count_if(met) AS m0
      FROM ind_students JOIN (SELECT DISTINCT school_id, district_id FROM schools) USING (school_id)
      GROUP BY district_id)
SELECT district_id, CASE WHEN n0 >= 10 THEN n0 END AS n, CASE WHEN n0 >= 10 THEN m0 END AS n_met,
       CASE WHEN n0 >= 10 THEN (m0 * 10000) // n0 END AS rate_bp, n0 < 10 AS suppressed
FROM d

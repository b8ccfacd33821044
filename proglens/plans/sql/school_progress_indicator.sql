WITH {reps}, {corr}
SELECT school_id, district_id, CASE WHEN n0 >= 10 THEN n0 END AS n, CASE WHEN n0 >= 10 THEN m0 END AS n_met,
       CASE WHEN n0 >= 10 THEN (m0 * 10000) // n0 END AS rate_bp, n0 < 10 AS suppressed
FROM school_ind

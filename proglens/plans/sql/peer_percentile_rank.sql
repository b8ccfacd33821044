WITH {reps},
p AS (SELECT * FROM pairs WHERE prior_level IS NOT NULL),
r AS (SELECT a.student_id, a.test_year, a.grade, a.prior_level,
             (SELECT count(*) FROM p b WHERE b.test_year = a.test_year AND b.grade = a.grade AND b.prior_level = a.prior_level) AS n_peers,
             (SELECT count(*) FROM p b WHERE b.test_year = a.test_year AND b.grade = a.grade AND b.prior_level = a.prior_level AND b.overall_ss < a.overall_ss) AS lower,
             (SELECT count(*) FROM p b WHERE b.test_year = a.test_year AND b.grade = a.grade AND b.prior_level = a.prior_level AND b.overall_ss = a.overall_ss) - 1 AS eq
      FROM p a)
SELECT student_id, test_year, grade, prior_level, n_peers,
       CAST(CASE WHEN n_peers = 1 THEN 50 ELSE floor(100 * (lower + eq / 2) / (n_peers - 1) + 0.5) END AS INT) AS peer_pct
FROM r

WITH {reps},
f AS (SELECT flags.test_year, flags.school_id, s.district_id, met FROM flags JOIN schools s USING (school_id) WHERE met IS NOT NULL),
st AS (SELECT test_year, count(*) AS n, count_if(met) AS m, n < 10 AS hid FROM f GROUP BY test_year),
d0 AS (SELECT test_year, district_id, count(*) AS n, count_if(met) AS m FROM f GROUP BY ALL),
d1 AS (SELECT d0.*, d0.n < 10 AS small, st.hid AS up, count_if(d0.n < 10) OVER (PARTITION BY test_year) AS k,
              row_number() OVER (PARTITION BY test_year ORDER BY d0.n < 10, d0.n, district_id) AS r
       FROM d0 JOIN st USING (test_year)),
d AS (SELECT *, CASE WHEN small THEN 'SMALL' WHEN r = 1 AND ((NOT up AND k = 1) OR (up AND k = 0)) THEN 'PROTECTING' END AS h FROM d1),
s0 AS (SELECT test_year, district_id, school_id, count(*) AS n, count_if(met) AS m FROM f GROUP BY ALL),
s1 AS (SELECT s0.*, s0.n < 10 AS small, d.h IS NOT NULL AS up, count_if(s0.n < 10) OVER (PARTITION BY test_year, district_id) AS k,
              row_number() OVER (PARTITION BY test_year, district_id ORDER BY s0.n < 10, s0.n, school_id) AS r
       FROM s0 JOIN d USING (test_year, district_id)),
s AS (SELECT *, CASE WHEN small THEN 'SMALL' WHEN r = 1 AND ((NOT up AND k = 1) OR (up AND k = 0)) THEN 'PROTECTING' END AS h FROM s1),
u AS (SELECT test_year, 'STATE' AS scope, NULL::BIGINT AS district_id, NULL::BIGINT AS school_id, n, m, CASE WHEN hid THEN 'SMALL' END AS h FROM st
      UNION ALL SELECT test_year, 'DISTRICT', district_id, NULL, n, m, h FROM d
      UNION ALL SELECT test_year, 'SCHOOL', district_id, school_id, n, m, h FROM s)
SELECT test_year, scope, district_id, school_id, CASE WHEN h IS NULL THEN n END AS n, CASE WHEN h IS NULL THEN m END AS n_met,
       CASE WHEN h IS NULL THEN m * 10000 // n END AS rate_bp, h AS hidden_as
FROM u

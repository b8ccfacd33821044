WITH l AS (
  SELECT DISTINCT e.student_id, e.school_year AS y, s.district_id,
         CASE WHEN upper(trim(e.grade)) IN ('KG', 'K', 'KN') THEN 0 ELSE TRY_CAST(upper(trim(e.grade)) AS INT) END AS grade
  FROM enrollments e LEFT JOIN (SELECT DISTINCT school_id, district_id FROM schools) s USING (school_id)
  WHERE upper(trim(e.el_status)) = 'EL'
),
g AS (SELECT DISTINCT student_id, y, grade FROM l),
stay AS (
  SELECT a.grade + 1 AS grade, count(b.student_id) / count(*)::DOUBLE AS rate
  FROM g a LEFT JOIN g b ON b.student_id = a.student_id AND b.y = 2019 AND b.grade = a.grade + 1 WHERE a.y = 2018 GROUP BY ALL
),
now AS (SELECT district_id, grade, count(*) AS n FROM l WHERE y = 2019 GROUP BY ALL),
fresh AS (
  SELECT l.district_id, l.grade, count(*) / 3.0::DOUBLE AS n FROM l LEFT JOIN g p ON p.student_id = l.student_id AND p.y = l.y - 1 AND p.grade = l.grade - 1
  WHERE l.y BETWEEN 2017 AND 2019 AND p.student_id IS NULL GROUP BY ALL
),
parts AS (
  SELECT district_id, grade, n AS n_2019, 0.0::DOUBLE AS n_continuing, 0.0::DOUBLE AS n_new FROM now
  UNION ALL SELECT district_id, now.grade + 1, 0, now.n * coalesce(rate, 0), 0 FROM now LEFT JOIN stay ON stay.grade = now.grade + 1 WHERE now.grade < 12
  UNION ALL SELECT district_id, grade, 0, 0, n FROM fresh
)
SELECT district_id, grade, sum(n_2019)::BIGINT AS n_2019, sum(n_continuing) AS n_continuing, sum(n_new) AS n_new,
       sum(n_continuing) + sum(n_new) AS n_forecast
FROM parts WHERE grade IS NOT NULL GROUP BY ALL HAVING sum(n_2019) > 0 OR sum(n_continuing) + sum(n_new) > 0

WITH e AS (SELECT DISTINCT student_id, school_year AS y, upper(trim(el_status)) AS s FROM enrollments),
f AS (SELECT student_id, min(y) AS ry FROM e WHERE s = 'RFEP' GROUP BY ALL),
rc AS (SELECT * FROM f WHERE EXISTS (SELECT 1 FROM e WHERE e.student_id = f.student_id AND s = 'EL' AND y < ry)),
a AS (SELECT student_id, test_year AS t, upper(trim(subject)) AS subject, achievement_level AS level FROM academic_results
      WHERE achievement_level IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY student_id, t, upper(trim(subject)) ORDER BY tested_on DESC, academic_id DESC) = 1),
ap AS (SELECT a.*, p.level AS prior FROM a LEFT JOIN a p ON p.student_id = a.student_id AND p.subject = a.subject AND p.t = a.t - 1),
g AS (SELECT ry, t, subject, 'RECLASSIFIED' AS student_group, level, prior FROM ap JOIN rc USING (student_id) WHERE t > ry
      UNION ALL
      SELECT e1.y, t, subject, 'STAYED_EL', level, prior FROM ap
      JOIN e e1 ON e1.student_id = ap.student_id AND e1.s = 'EL' AND e1.y < t
      JOIN e e2 ON e2.student_id = ap.student_id AND e2.s = 'EL' AND e2.y = t
      LEFT JOIN f ON f.student_id = ap.student_id AND f.ry <= t
      WHERE f.student_id IS NULL AND e1.y IN (SELECT ry FROM rc))
SELECT ry AS reclass_year, t AS test_year, subject, student_group, count(*) AS n, avg(level) AS mean_level, count(prior) AS n_matched,
       count_if(prior IS NOT NULL AND (level > prior OR level = 4)) AS n_met
FROM g GROUP BY ALL

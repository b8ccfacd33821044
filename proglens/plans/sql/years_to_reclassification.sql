WITH e AS (SELECT DISTINCT student_id, school_year AS y, upper(trim(el_status)) AS s FROM enrollments),
att AS (SELECT student_id, us_entry_date AS d FROM student_updates WHERE upper(trim(op)) <> 'D'
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1),
r AS (SELECT student_id, y, bool_or(s = 'RFEP') AS out FROM e WHERE s IN ('EL', 'RFEP')
      AND EXISTS (SELECT 1 FROM e b WHERE b.student_id = e.student_id AND b.y = e.y - 1 AND b.s = 'EL')
      AND NOT EXISTS (SELECT 1 FROM e b WHERE b.student_id = e.student_id AND b.y < e.y AND b.s = 'RFEP')
      GROUP BY ALL),
k AS (SELECT CAST(y - CASE WHEN month(d) >= 7 THEN year(d) + 1 ELSE year(d) END AS INT) AS years_in_us, out
      FROM r JOIN att USING (student_id) WHERE d IS NOT NULL),
c AS (SELECT years_in_us, count(*) AS n_at_risk, count_if(out) AS n_reclassified FROM k WHERE years_in_us >= 1 GROUP BY years_in_us)
SELECT c.years_in_us, c.n_at_risk, c.n_reclassified, product(1 - p.n_reclassified / p.n_at_risk) AS share_still_el
FROM c JOIN c p ON p.years_in_us <= c.years_in_us GROUP BY ALL

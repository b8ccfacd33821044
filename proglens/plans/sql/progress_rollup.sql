WITH {reps},
att AS (
  SELECT student_id, upper(trim(ethnicity)) AS ethnicity FROM student_updates
  WHERE upper(trim(op)) <> 'D'
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1
),
f AS (
  SELECT flags.test_year, s.district_id, flags.school_id, att.ethnicity, flags.met
  FROM flags LEFT JOIN (SELECT DISTINCT school_id, district_id FROM schools) s USING (school_id)
  LEFT JOIN att USING (student_id) WHERE met IS NOT NULL
)
SELECT test_year,
       CASE WHEN grouping(school_id) = 0 THEN 'SCHOOL' WHEN grouping(district_id) = 0 THEN 'DISTRICT' ELSE 'STATE' END AS scope,
       grouping(ethnicity) = 0 AS by_ethnicity, district_id, school_id, ethnicity,
       count(*) AS n, count_if(met) AS n_met, (count_if(met) * 10000) // count(*) AS rate_bp
FROM f GROUP BY GROUPING SETS ((test_year), (test_year, district_id), (test_year, district_id, school_id),
  (test_year, ethnicity), (test_year, district_id, ethnicity), (test_year, district_id, school_id, ethnicity))

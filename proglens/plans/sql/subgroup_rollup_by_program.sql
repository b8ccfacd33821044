WITH {reps},
att AS (
  SELECT student_id, sped, econ_disadv FROM student_updates
  WHERE upper(trim(op)) <> 'D'
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1
),
f AS (
  SELECT flags.test_year, s.district_id, flags.school_id, att.sped, att.econ_disadv, flags.met
  FROM flags LEFT JOIN (SELECT DISTINCT school_id, district_id FROM schools) s USING (school_id)
  LEFT JOIN att USING (student_id) WHERE met IS NOT NULL
),
r AS (
  SELECT test_year,
         CASE WHEN grouping(school_id) = 0 THEN 'SCHOOL' WHEN grouping(district_id) = 0 THEN 'DISTRICT'
              ELSE 'STATE' END AS scope,
         CASE WHEN grouping(sped) = 0 THEN 'DISABILITY' ELSE 'ECON_DISADV' END AS program,
         CASE WHEN grouping(sped) = 0 THEN sped ELSE econ_disadv END AS in_program,
         district_id, school_id, count(*) AS n, count_if(met) AS n_met,
         (count_if(met) * 10000) // count(*) AS rate_bp
  FROM f
  GROUP BY GROUPING SETS ((test_year, sped), (test_year, district_id, sped),
                          (test_year, district_id, school_id, sped),
                          (test_year, econ_disadv), (test_year, district_id, econ_disadv),
                          (test_year, district_id, school_id, econ_disadv))
)
SELECT test_year, scope, program, in_program, district_id, school_id,
       CASE WHEN n >= 10 THEN n END AS n, CASE WHEN n >= 10 THEN n_met END AS n_met,
       CASE WHEN n >= 10 THEN rate_bp END AS rate_bp, n < 10 AS suppressed
FROM r

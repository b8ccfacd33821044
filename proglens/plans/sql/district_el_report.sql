WITH {reps},
e AS (SELECT student_id, school_year AS y, upper(trim(el_status)) AS s, d.district_id
      FROM enrollments LEFT JOIN schools d USING (school_id)),
el AS (SELECT DISTINCT student_id, district_id FROM e WHERE y = 2019 AND s = 'EL'),
ex AS (SELECT DISTINCT student_id, district_id FROM e WHERE y = 2019 AND s = 'RFEP'
       AND student_id IN (SELECT student_id FROM e WHERE y = 2018 AND s = 'EL') AND student_id NOT IN (SELECT student_id FROM el)),
m AS (SELECT 'DISTRICT' AS scope, district_id, student_id, true AS learner FROM el
      UNION ALL SELECT 'DISTRICT', district_id, student_id, false FROM ex
      UNION ALL SELECT DISTINCT 'STATE', NULL::BIGINT, student_id, true FROM el
      UNION ALL SELECT DISTINCT 'STATE', NULL::BIGINT, student_id, false FROM ex),
att AS (SELECT student_id, sped, us_entry_date FROM student_updates WHERE upper(trim(op)) <> 'D'
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1),
r AS (SELECT m.*, sped, us_entry_date, level, met FROM m LEFT JOIN att USING (student_id)
      LEFT JOIN (SELECT * FROM flags WHERE test_year = 2019) USING (student_id)),
x AS (SELECT *, false AS sped_only FROM r UNION ALL SELECT *, true FROM r WHERE sped)
SELECT scope, district_id, sped_only, count_if(learner) AS n_el, count_if(learner AND level IS NOT NULL) AS n_tested,
       count_if(learner AND level = 4) AS n_proficient, count_if(learner AND met IS NOT NULL) AS n_matched, count_if(learner AND met) AS n_met,
       count_if(learner AND us_entry_date < DATE '2014-07-01' AND level IS DISTINCT FROM 4) AS n_long_term, count_if(NOT learner) AS n_exited
FROM x GROUP BY ALL

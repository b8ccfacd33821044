WITH {reps},
att AS (SELECT student_id, sped FROM student_updates WHERE upper(trim(op)) <> 'D'
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1),
r AS (SELECT f.school_id, a.sped, f.met FROM flags f JOIN att a USING (student_id)
      WHERE f.test_year = 2019 AND f.met IS NOT NULL AND f.school_id IS NOT NULL AND a.sped IS NOT NULL),
g AS (SELECT school_id, count_if(sped) AS n_sped, count_if(sped AND met) AS ms,
             count_if(NOT sped) AS n_other, count_if(NOT sped AND met) AS mo FROM r GROUP BY school_id)
SELECT school_id, n_sped, CASE WHEN n_sped > 0 THEN ms * 10000 // n_sped END AS rate_sped,
       n_other, CASE WHEN n_other > 0 THEN mo * 10000 // n_other END AS rate_other,
       (CASE WHEN n_other > 0 THEN mo * 10000 // n_other END) - (CASE WHEN n_sped > 0 THEN ms * 10000 // n_sped END) AS gap_bp
FROM g

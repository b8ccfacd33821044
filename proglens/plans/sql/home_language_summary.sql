WITH {reps},
att AS (SELECT student_id, upper(trim(regexp_replace(home_language, '\s+', ' ', 'g'))) AS lang FROM student_updates
        WHERE upper(trim(op)) <> 'D'
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1),
c AS (SELECT s.district_id, coalesce(att.lang, 'UNKNOWN') AS home_language, count(*) AS n_students
      FROM reps JOIN (SELECT DISTINCT school_id, district_id FROM schools) s USING (school_id)
      LEFT JOIN att USING (student_id) WHERE reps.test_year = 2019 GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY district_id ORDER BY n_students DESC) AS INT) AS lang_rank FROM c

WITH {reps},
att AS (SELECT student_id, us_entry_date FROM student_updates WHERE upper(trim(op)) <> 'D'
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1),
q AS (SELECT DISTINCT student_id FROM enrollments WHERE school_year = 2019 AND upper(trim(el_status)) = 'EL'),
l AS (SELECT student_id, test_year, level FROM reps QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY test_year DESC) = 1)
SELECT q.student_id, att.us_entry_date, l.test_year AS latest_year, l.level AS latest_level
FROM q JOIN att USING (student_id) LEFT JOIN l USING (student_id) WHERE att.us_entry_date <= DATE '2013-06-30'

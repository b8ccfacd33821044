WITH u AS (SELECT DISTINCT * FROM student_updates),
v AS (SELECT *, lead(updated_at) OVER (PARTITION BY student_id ORDER BY updated_at, update_id) AS valid_to FROM u)
SELECT student_id, update_id, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       first_name, last_name, birth_date, gender, ethnicity, home_language, sped, econ_disadv, us_entry_date
FROM v WHERE upper(trim(op)) <> 'D'

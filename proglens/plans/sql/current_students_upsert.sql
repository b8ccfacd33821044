WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM student_updates)
           QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT student_id, updated_at, first_name, last_name, birth_date, gender, ethnicity,
       array_to_string(list_transform(string_split(trim(home_language), ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS home_language,
       sped, econ_disadv, us_entry_date
FROM l WHERE upper(trim(op)) <> 'D'

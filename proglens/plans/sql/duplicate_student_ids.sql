WITH l AS (SELECT * FROM student_updates
           QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1),
k AS (SELECT student_id, birth_date,
             lower(nfc_normalize(trim(regexp_replace(first_name, '\s+', ' ', 'g')))) AS f,
             lower(nfc_normalize(trim(regexp_replace(last_name, '\s+', ' ', 'g')))) AS s
      FROM l WHERE upper(trim(op)) <> 'D' AND first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL)
SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, a.birth_date
FROM k a JOIN k b ON a.f = b.f AND a.s = b.s AND a.birth_date = b.birth_date AND a.student_id < b.student_id

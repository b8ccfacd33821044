WITH {reps},
att AS (SELECT student_id, us_entry_date FROM student_updates WHERE upper(trim(op)) <> 'D'
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT student_id, school_id, us_entry_date, CAST(CAST(completed_at AS DATE) - us_entry_date AS INT) AS days_in_us
FROM reps JOIN att USING (student_id)
WHERE test_year = 2019 AND completed_at IS NOT NULL AND us_entry_date IS NOT NULL AND CAST(completed_at AS DATE) - us_entry_date < 365

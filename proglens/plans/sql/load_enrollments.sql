SELECT DISTINCT enrollment_id, student_id, school_id, school_year,
       CASE WHEN upper(trim(grade)) = 'KG' THEN 0
            WHEN TRY_CAST(trim(grade) AS INT) BETWEEN 0 AND 12 AND regexp_full_match(trim(grade), '[0-9]{1,4}') THEN TRY_CAST(trim(grade) AS INT) END AS grade,
       entry_date, exit_date, upper(trim(el_status)) AS el_status, reported_at
FROM enrollments WHERE entry_date IS NOT NULL AND (exit_date IS NULL OR exit_date >= entry_date)

SELECT student_id, CAST(count(DISTINCT school_year) AS INT) AS n_years, min(school_year) AS first_year, max(school_year) AS last_year,
       count(DISTINCT school_year) < max(school_year) - min(school_year) + 1 AS gap
FROM enrollments WHERE upper(trim(el_status)) = 'EL' GROUP BY student_id

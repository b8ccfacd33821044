WITH {reps}
SELECT student_id, school_id, overall_ss, least(listening_ss, speaking_ss, reading_ss, writing_ss) AS min_domain
FROM reps WHERE test_year = 2019 AND level = 4
  AND student_id IN (SELECT student_id FROM enrollments WHERE school_year = 2019 AND upper(trim(el_status)) = 'EL')

WITH {load}
SELECT result_id, student_id, school_id, test_year, grade, test_type, score_status, completed_at, listening_ss,
       speaking_ss, reading_ss, writing_ss, overall_ss, overall_level, accommodations, loaded_at, source_file, remarks
FROM checked WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1

WITH {reps},
r AS (SELECT reps.test_year, s.district_id, reps.grade, reps.level FROM reps
      LEFT JOIN (SELECT DISTINCT school_id, district_id FROM schools) s USING (school_id))
SELECT test_year, district_id, grade, level, grouping(district_id) = 0 AS grouped_district,
       grouping(grade) = 0 AS grouped_grade, grouping(level) = 0 AS grouped_level, count(*) AS n_students
FROM r GROUP BY test_year, CUBE (district_id, grade, level)

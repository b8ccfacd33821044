-- Shared prefix: standardized raw results with the loader's rejection reason.
spans AS (SELECT test_year, grade, min(min_ss) FILTER (WHERE level = 1) AS lo, max(max_ss) FILTER (WHERE level = 4) AS hi
          FROM cut_scores GROUP BY ALL),
std AS (
  SELECT t.* REPLACE (
           CASE WHEN upper(trim(t.grade)) IN ('K', 'KN') THEN 0
                WHEN regexp_full_match(upper(trim(t.grade)), '[0-9]{1,4}') AND TRY_CAST(upper(trim(t.grade)) AS INT) BETWEEN 0 AND 12
                THEN TRY_CAST(upper(trim(t.grade)) AS INT) END AS grade,
           upper(trim(t.test_type)) AS test_type, upper(trim(t.score_status)) AS score_status)
  FROM test_results t
),
checked AS (
  SELECT std.*, CASE
      WHEN student_id IS NULL THEN 'NO_STUDENT' WHEN school_id IS NULL THEN 'NO_SCHOOL'
      WHEN std.grade IS NULL THEN 'BAD_GRADE'
      WHEN test_type NOT IN ('SUMMATIVE', 'ALTERNATE', 'INITIAL') THEN 'BAD_TYPE'
      WHEN score_status = 'SCORED' AND (overall_ss IS NULL OR (test_type = 'SUMMATIVE'
           AND NOT coalesce(overall_ss BETWEEN spans.lo AND spans.hi, false))) THEN 'BAD_SCORE' END AS reason
  FROM std LEFT JOIN spans ON spans.test_year = std.test_year AND spans.grade = std.grade
)

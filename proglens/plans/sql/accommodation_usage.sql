WITH f AS (SELECT * FROM test_results WHERE upper(trim(test_type)) = 'SUMMATIVE' AND student_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1),
c AS (SELECT DISTINCT result_id, student_id, test_year, regexp_replace(upper(trim(unnest(accommodations))), ' +', '_', 'g') AS code
      FROM f)
SELECT test_year, code, count(*) AS n_records, count(DISTINCT student_id) AS n_students FROM c
WHERE code IS NOT NULL AND code <> '' GROUP BY ALL

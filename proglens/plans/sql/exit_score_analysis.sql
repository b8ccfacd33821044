WITH {reps},
ela AS (SELECT student_id, test_year, achievement_level >= 3 AS meets FROM academic_results
        WHERE upper(trim(subject)) = 'ELA' AND achievement_level IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY student_id, test_year ORDER BY tested_on DESC, academic_id DESC) = 1),
p AS (SELECT test_year, grade, overall_ss AS ss, meets FROM reps JOIN ela USING (student_id, test_year)),
s AS (SELECT test_year, grade, c.ss, count_if((p.ss >= c.ss) = meets) AS agree
      FROM p JOIN (SELECT DISTINCT test_year, grade, ss FROM p) c USING (test_year, grade) GROUP BY ALL),
b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY test_year, grade ORDER BY agree DESC, ss) = 1)
SELECT p.test_year, p.grade, count(*) AS n, count_if(meets) AS n_meets, b.ss AS best_ss, b.agree AS n_agree_best,
       cuts.min_ss AS official_ss, count_if((p.ss >= cuts.min_ss) = meets) AS n_agree_official
FROM p JOIN b USING (test_year, grade) JOIN cuts ON cuts.test_year = p.test_year AND cuts.grade = p.grade AND cuts.level = 4
GROUP BY ALL

WITH {reps},
sy AS (SELECT school_id, test_year, count(*) AS n, sum(overall_ss) AS s FROM reps WHERE school_id IS NOT NULL GROUP BY ALL)
SELECT a.school_id, a.test_year, a.n, a.s / a.n AS mean_ss,
       (SELECT sum(b.s) / sum(b.n) FROM sy b WHERE b.school_id = a.school_id AND b.test_year BETWEEN a.test_year - 2 AND a.test_year) AS mean_3yr
FROM sy a

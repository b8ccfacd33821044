WITH {reps},
o AS (SELECT test_year, grade, overall_ss, row_number() OVER (PARTITION BY test_year, grade ORDER BY overall_ss) AS pos,
             count(*) OVER (PARTITION BY test_year, grade) AS n FROM reps)
SELECT test_year, grade, max(n) AS n, min(overall_ss) AS min_ss,
       max(overall_ss) FILTER (WHERE pos = greatest(1, ceil(n * 0.25))) AS p25,
       max(overall_ss) FILTER (WHERE pos = greatest(1, ceil(n * 0.5))) AS p50,
       max(overall_ss) FILTER (WHERE pos = greatest(1, ceil(n * 0.75))) AS p75,
       max(overall_ss) AS max_ss, avg(overall_ss) AS mean_ss
FROM o GROUP BY ALL

WITH {reps}
SELECT test_year, CASE WHEN grade <= 5 THEN 'K-5' WHEN grade <= 8 THEN '6-8' ELSE '9-12' END AS span,
       count(*) AS n, count_if(met) AS n_met, count_if(met) * 10000 // count(*) AS rate_bp
FROM flags WHERE met IS NOT NULL GROUP BY ALL

WITH {reps},
c AS (SELECT school_id, test_year, count(*) AS n, (count_if(met) * 10000) // count(*) AS r
      FROM flags WHERE met IS NOT NULL AND school_id IS NOT NULL AND test_year IN (2018, 2019) GROUP BY ALL)
SELECT school_id, max(n) FILTER (WHERE test_year = 2018) AS n_2018, max(r) FILTER (WHERE test_year = 2018) AS rate_2018,
       max(n) FILTER (WHERE test_year = 2019) AS n_2019, max(r) FILTER (WHERE test_year = 2019) AS rate_2019,
       max(r) FILTER (WHERE test_year = 2019) - max(r) FILTER (WHERE test_year = 2018) AS change_bp,
       coalesce(max(n) FILTER (WHERE test_year = 2018) >= 10 AND max(n) FILTER (WHERE test_year = 2019) >= 10, false) AS both_published
FROM c GROUP BY school_id

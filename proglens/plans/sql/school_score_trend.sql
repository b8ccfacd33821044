WITH {reps},
sy AS (SELECT school_id, test_year, avg(overall_ss) AS m FROM reps WHERE school_id IS NOT NULL GROUP BY ALL)
SELECT school_id, CAST(count(*) AS INT) AS n_years, regr_slope(m, test_year) AS slope FROM sy GROUP BY school_id HAVING count(*) >= 2

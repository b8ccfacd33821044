WITH {reps}
SELECT test_year, school_id, count(*) AS n, count_if(met) AS n_met,
       (count_if(met) * 10000) // count(*) AS rate_bp
FROM flags WHERE met IS NOT NULL GROUP BY test_year, school_id

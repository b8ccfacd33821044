WITH {reps},
f AS (SELECT student_id, test_year, met FROM flags WHERE met IS NOT NULL),
isl AS (SELECT student_id, test_year,
               test_year - row_number() OVER (PARTITION BY student_id ORDER BY test_year) AS island
        FROM f WHERE met),
s AS (SELECT student_id, island, count(*) AS len, max(test_year) AS e FROM isl GROUP BY ALL),
best AS (SELECT student_id, len, e FROM s
         QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY len DESC, e DESC) = 1)
SELECT f.student_id, CAST(count(*) AS INT) AS n_flagged, CAST(count_if(met) AS INT) AS n_met,
       CAST(coalesce(max(best.len), 0) AS INT) AS longest_streak, CAST(max(best.e) AS INT) AS streak_end
FROM f LEFT JOIN best USING (student_id) GROUP BY f.student_id

WITH {reps},
old AS (SELECT f.*, coalesce((SELECT max(c.level) FROM cuts c WHERE c.test_year = 2018 AND c.grade = f.grade
                              AND c.min_ss <= f.overall_ss), 1) AS old_level
        FROM flags f WHERE test_year = 2019 AND prior_level IS NOT NULL),
m AS (SELECT school_id, met, old_level > prior_level OR old_level = 4 AS met_old FROM old)
SELECT school_id, count(*) AS n, count_if(met) AS n_met_new, count_if(met_old) AS n_met_old, count_if(met <> met_old) AS n_changed,
       count_if(met) * 10000 // count(*) - count_if(met_old) * 10000 // count(*) AS effect_bp
FROM m GROUP BY school_id

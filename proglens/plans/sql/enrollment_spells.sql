WITH e AS (SELECT DISTINCT * FROM enrollments WHERE entry_date IS NOT NULL AND (exit_date IS NULL OR exit_date >= entry_date)),
m AS (SELECT *, coalesce(exit_date, DATE '9999-12-31') AS e_end,
             max(coalesce(exit_date, DATE '9999-12-31')) OVER (PARTITION BY student_id, school_id ORDER BY entry_date, coalesce(exit_date, DATE '9999-12-31'), enrollment_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM e),
s AS (SELECT *, sum(CASE WHEN prev_end IS NULL THEN 1 WHEN prev_end = DATE '9999-12-31' THEN 0
                         WHEN entry_date > prev_end + INTERVAL 1 DAY THEN 1 ELSE 0 END)
                OVER (PARTITION BY student_id, school_id ORDER BY entry_date, e_end, enrollment_id ROWS UNBOUNDED PRECEDING) AS spell FROM m)
SELECT student_id, school_id, min(entry_date) AS spell_start,
       CASE WHEN max(e_end) = DATE '9999-12-31' THEN NULL ELSE max(e_end) END AS spell_end,
       count(DISTINCT enrollment_id) AS n_rows
FROM s GROUP BY student_id, school_id, spell

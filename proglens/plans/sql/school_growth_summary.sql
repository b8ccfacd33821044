WITH {reps},
growth_pairs AS (
  SELECT student_id, test_year, school_id, grade, overall_ss,
         CAST(floor(prior_ss / 10) * 10 AS INTEGER) AS prior_bin
  FROM flags WHERE prior_ss IS NOT NULL
),
vc AS (
  SELECT test_year, grade, prior_bin, overall_ss, count(*) AS k FROM growth_pairs GROUP BY ALL
),
ranks AS (
  SELECT *, coalesce(sum(k) OVER (PARTITION BY test_year, grade, prior_bin ORDER BY overall_ss
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
         sum(k) OVER (PARTITION BY test_year, grade, prior_bin) AS n
  FROM vc
),
growth AS (
  SELECT p.test_year, p.school_id,
         least(greatest(CASE WHEN r.n <= 1 THEN 50
                             ELSE (2 * (100 * (2 * r.below + r.k - 1)) + 2 * (r.n - 1)) // (4 * (r.n - 1)) END,
                        1), 99) AS sgp
  FROM growth_pairs p JOIN ranks r USING (test_year, grade, prior_bin, overall_ss)
  WHERE p.school_id IS NOT NULL
),
agg AS (
  SELECT test_year, school_id, count(*) AS n, CAST(median(sgp) AS DOUBLE) AS med FROM growth GROUP BY ALL
)
SELECT test_year, school_id, CASE WHEN n >= 10 THEN n END AS n_students,
       CASE WHEN n >= 10 THEN med END AS median_sgp, n < 10 AS suppressed
FROM agg

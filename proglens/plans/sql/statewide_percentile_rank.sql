WITH {reps}, {corr}
SELECT school_id, rate_bp,
       CASE WHEN count(*) OVER () = 1 THEN 0.0
            ELSE (SELECT count(*) FROM published q WHERE q.rate_bp < p.rate_bp) / (count(*) OVER () - 1) END AS pct_rank
FROM published p

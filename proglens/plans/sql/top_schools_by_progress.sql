WITH {reps}, {corr},
r AS (SELECT district_id, school_id, n, rate_bp,
             CAST(rank() OVER (PARTITION BY district_id ORDER BY rate_bp DESC) AS INT) AS rank_in_district
      FROM published)
SELECT * FROM r WHERE rank_in_district <= 5

WITH {reps}, {corr}
SELECT district_id, school_id, rate_bp,
       CAST(rank() OVER (PARTITION BY district_id ORDER BY rate_bp DESC) AS INT) AS rank_in_district
FROM published

WITH {reps},
mix AS (
  SELECT school_id,
         count_if(level = 1) / count(*) AS s1, count_if(level = 2) / count(*) AS s2,
         count_if(level = 3) / count(*) AS s3, count_if(level = 4) / count(*) AS s4
  FROM reps
  WHERE test_year = 2019 AND school_id IS NOT NULL
  GROUP BY school_id
  HAVING count(*) >= 10
),
profile_pairs AS (
  SELECT a.school_id, b.school_id AS neighbor_id,
         sqrt(pow(a.s1 - b.s1, 2) + pow(a.s2 - b.s2, 2) + pow(a.s3 - b.s3, 2) + pow(a.s4 - b.s4, 2)) AS distance
  FROM mix a JOIN mix b ON a.school_id <> b.school_id
)
SELECT school_id,
       CAST(row_number() OVER (PARTITION BY school_id ORDER BY distance, neighbor_id) AS INTEGER) AS nbr_rank,
       neighbor_id, distance
FROM profile_pairs
QUALIFY nbr_rank <= 5

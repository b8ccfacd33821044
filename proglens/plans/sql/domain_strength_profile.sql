WITH {reps},
g AS (SELECT school_id, test_year, count(*) AS n, avg(listening_ss) AS mean_listening, avg(speaking_ss) AS mean_speaking,
             avg(reading_ss) AS mean_reading, avg(writing_ss) AS mean_writing
      FROM reps WHERE school_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE
  WHEN coalesce(mean_listening, mean_speaking, mean_reading, mean_writing) IS NULL THEN NULL
  WHEN mean_listening IS NOT NULL AND mean_listening <= coalesce(least(mean_speaking, mean_reading, mean_writing), mean_listening) THEN 'LISTENING'
  WHEN mean_speaking IS NOT NULL AND mean_speaking <= coalesce(least(mean_reading, mean_writing), mean_speaking) THEN 'SPEAKING'
  WHEN mean_reading IS NOT NULL AND mean_reading <= coalesce(mean_writing, mean_reading) THEN 'READING'
  ELSE 'WRITING' END AS weakest
FROM g

WITH {reps},
p AS (SELECT a.school_id, a.grade, CAST(a.overall_ss AS DOUBLE) AS y, CAST(b.overall_ss AS DOUBLE) AS x
      FROM reps a JOIN reps b ON a.student_id = b.student_id AND a.test_year = 2019 AND b.test_year = 2018),
m AS (SELECT grade, avg(x) AS mx, avg(y) AS my FROM p GROUP BY grade),
c AS (SELECT school_id, x - mx AS dx, y - my AS dy FROM p JOIN m USING (grade)),
b AS (SELECT sum(dx * dy) / sum(dx * dx) AS slope FROM c)
SELECT school_id, count(*) AS n, avg(dy - slope * dx) AS mean_residual FROM c, b GROUP BY school_id

-- Each node's least incident cable under the order (weight, src, dst).
WITH e AS (SELECT LEAST(end_a, end_b) AS src, GREATEST(end_a, end_b) AS dst, MIN(cost) AS weight
           FROM cables WHERE end_a <> end_b GROUP BY 1, 2),
s AS (SELECT src AS component, * FROM e UNION ALL SELECT dst, * FROM e)
SELECT component, src, dst, weight FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY component ORDER BY weight, src, dst) AS r FROM s) WHERE r = 1

-- The least cable leaving each group of nodes with equal id mod 25.
WITH e AS (SELECT LEAST(end_a, end_b) AS src, GREATEST(end_a, end_b) AS dst, MIN(cost) AS weight
           FROM cables WHERE end_a <> end_b GROUP BY 1, 2),
s AS (SELECT ((src % 25) + 25) % 25 AS component, ((dst % 25) + 25) % 25 AS other, * FROM e
      UNION ALL SELECT ((dst % 25) + 25) % 25, ((src % 25) + 25) % 25, * FROM e)
SELECT component, src, dst, weight FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY component ORDER BY weight, src, dst) AS r
  FROM s WHERE component <> other) WHERE r = 1

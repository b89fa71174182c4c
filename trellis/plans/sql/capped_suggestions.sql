-- Suggestions where owners with more than 100 friends add no mutual counts.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id),
small AS (SELECT * FROM e WHERE src IN (SELECT src FROM e GROUP BY src HAVING COUNT(*) <= 100)),
m AS (SELECT a.dst AS id, b.dst AS candidate, COUNT(*) AS mutual
      FROM small a JOIN small b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
c AS (SELECT m.* FROM m ANTI JOIN e ON e.src = m.id AND e.dst = m.candidate)
SELECT id, candidate, mutual, rank FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY mutual DESC, candidate) AS rank FROM c)
WHERE rank <= 10

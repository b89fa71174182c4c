-- Mutual counts without pairs the user already lists.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id),
m AS (SELECT a.dst AS id, b.dst AS candidate, COUNT(*) AS mutual
      FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2)
SELECT m.* FROM m ANTI JOIN e ON e.src = m.id AND e.dst = m.candidate

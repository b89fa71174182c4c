-- Ordered suggestion arrays, plus empty arrays for friendless list owners.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id),
m AS (SELECT a.dst AS id, b.dst AS candidate, COUNT(*) AS mutual
      FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
c AS (SELECT m.* FROM m ANTI JOIN e ON e.src = m.id AND e.dst = m.candidate),
t AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY mutual DESC, candidate) AS rank FROM c)
      WHERE rank <= 10)
SELECT id, LIST({'rank': rank, 'candidate': candidate} ORDER BY rank) AS suggestions FROM t GROUP BY id
UNION ALL
SELECT DISTINCT member_id, []::STRUCT("rank" BIGINT, candidate BIGINT)[] FROM friend_lists
WHERE member_id NOT IN (SELECT src FROM e) AND member_id NOT IN (SELECT id FROM t)

-- Every member's and listed user's ordered suggestions with mutual counts.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id),
m AS (SELECT a.dst AS id, b.dst AS candidate, COUNT(*) AS mutual
      FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
c AS (SELECT m.* FROM m ANTI JOIN e ON e.src = m.id AND e.dst = m.candidate),
t AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY mutual DESC, candidate) AS rank FROM c)
      WHERE rank <= 10),
g AS (SELECT id, LIST({'rank': rank, 'candidate': candidate, 'mutual': mutual} ORDER BY rank) AS s FROM t GROUP BY id),
ids AS (SELECT member_id AS id FROM members UNION SELECT src FROM e UNION SELECT dst FROM e)
SELECT ids.id AS member_id,
       COALESCE(g.s, []::STRUCT("rank" BIGINT, candidate BIGINT, mutual BIGINT)[]) AS suggestions
FROM ids LEFT JOIN g USING (id)

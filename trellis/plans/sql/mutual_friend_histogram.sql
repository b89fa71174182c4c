-- Users by the sum of their mutual-friend counts, in ranges from one power of two to the next.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id),
m AS (SELECT a.dst AS id, COUNT(*) AS c FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1),
u AS (SELECT id, COALESCE(c, 0) AS c FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) LEFT JOIN m USING (id)),
r AS (SELECT 0 AS low, 1 AS high UNION ALL SELECT 1::BIGINT << i, 1::BIGINT << (i + 1) FROM range(61) t(i))
SELECT low::BIGINT AS from_count, COUNT(*) AS users, SUM(c)::BIGINT AS pairs
FROM u JOIN r ON c >= low AND c < high GROUP BY 1

-- Sorted distinct friends of every member and list owner.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id),
ids AS (SELECT member_id AS id FROM members UNION SELECT member_id FROM friend_lists),
g AS (SELECT src AS id, LIST(dst ORDER BY dst) AS neighbors FROM e GROUP BY src)
SELECT id, COALESCE(neighbors, []::BIGINT[]) AS neighbors, LEN(COALESCE(neighbors, []::BIGINT[]))::BIGINT AS out_degree
FROM ids LEFT JOIN g USING (id)

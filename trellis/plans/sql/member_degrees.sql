-- Out- and in-degree over distinct friend edges.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id),
ids AS (SELECT member_id AS id FROM members UNION SELECT member_id FROM friend_lists UNION SELECT dst FROM e)
SELECT id, (SELECT COUNT(*) FROM e WHERE e.src = ids.id) AS out_degree,
       (SELECT COUNT(*) FROM e WHERE e.dst = ids.id) AS in_degree,
       id IN (SELECT member_id FROM members) AS is_member
FROM ids

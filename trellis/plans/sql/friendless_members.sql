-- Members and list owners with no friend edge of their own.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id),
ids AS (SELECT member_id AS id FROM members UNION SELECT member_id FROM friend_lists)
SELECT id, id IN (SELECT member_id FROM friend_lists) AS has_list,
       (SELECT COUNT(*) FROM e WHERE e.dst = ids.id) AS listed_by
FROM ids WHERE id NOT IN (SELECT src FROM e)

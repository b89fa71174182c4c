-- Distinct directed friend edges from all lists.
SELECT DISTINCT member_id AS src, f AS dst
FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
WHERE f IS NOT NULL AND f <> member_id

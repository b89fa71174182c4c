-- Friend edges not listed back.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id)
SELECT a.src, a.dst, a.dst IN (SELECT member_id FROM friend_lists) AS dst_has_list
FROM e a ANTI JOIN e b ON b.src = a.dst AND b.dst = a.src

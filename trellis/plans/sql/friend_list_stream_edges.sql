-- Once every list has streamed in: distinct friend edges with the earliest listing time.
SELECT member_id AS src, f AS dst, MIN(listed_at) AS first_listed
FROM (SELECT member_id, UNNEST(friend_ids) AS f, listed_at FROM friend_lists)
WHERE f IS NOT NULL AND f <> member_id GROUP BY member_id, f

-- Union of each member's most recently published lists.
WITH latest AS (SELECT member_id, MAX(listed_at) AS listed_at FROM friend_lists GROUP BY 1),
f AS (SELECT DISTINCT l.member_id, UNNEST(l.friend_ids) AS f
      FROM friend_lists l JOIN latest USING (member_id, listed_at))
SELECT latest.member_id, latest.listed_at,
       COALESCE((SELECT LIST(f ORDER BY f) FROM f WHERE f.member_id = latest.member_id
                 AND f.f IS NOT NULL AND f.f <> latest.member_id), []::BIGINT[]) AS friend_ids
FROM latest

-- Top suggestions with the candidate's trimmed handle.
WITH e AS (SELECT DISTINCT member_id AS src, f AS dst
           FROM (SELECT member_id, UNNEST(friend_ids) AS f FROM friend_lists)
           WHERE f IS NOT NULL AND f <> member_id),
m AS (SELECT a.dst AS id, b.dst AS candidate, COUNT(*) AS mutual
      FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
c AS (SELECT m.* FROM m ANTI JOIN e ON e.src = m.id AND e.dst = m.candidate),
t AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY mutual DESC, candidate) AS rank FROM c)
      WHERE rank <= 10),
h AS (SELECT member_id, NULLIF(REGEXP_REPLACE(handle, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS handle FROM members)
SELECT t.id, t.candidate, t.rank, t.mutual, h.handle FROM t LEFT JOIN h ON h.member_id = t.candidate

-- Top-ten suggestions from lists before the cutoff against the friends that later lists add.
WITH f AS (SELECT member_id AS src, UNNEST(friend_ids) AS dst,
                  COALESCE(listed_at < TIMESTAMPTZ '2026-04-15 00:00:00+00', FALSE) AS early FROM friend_lists),
known AS (SELECT DISTINCT src, dst FROM f WHERE early AND dst <> src),
new AS (SELECT DISTINCT src, dst FROM f WHERE NOT early AND dst <> src EXCEPT SELECT src, dst FROM known),
m AS (SELECT a.dst AS src, b.dst AS dst, COUNT(*) AS mutual
      FROM known a JOIN known b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
s AS (SELECT src, dst, ROW_NUMBER() OVER (PARTITION BY src ORDER BY mutual DESC, dst) AS rank
      FROM m ANTI JOIN known USING (src, dst) QUALIFY rank <= 10),
r AS (SELECT rank, COUNT(*) AS suggested, COUNT(*) FILTER (WHERE (src, dst) IN (SELECT (src, dst) FROM new)) AS hits
      FROM s WHERE src IN (SELECT src FROM new) GROUP BY 1)
SELECT rank, suggested, hits, hits / suggested AS hit_rate,
       SUM(hits) OVER (ORDER BY rank) / (SELECT COUNT(*) FROM new) AS recall
FROM r

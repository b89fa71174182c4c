-- Four rounds of PageRank (damping 0.85) that start at and jump to the ten pages with the most
-- link rows pointing at them, written out round by round.
WITH links AS (SELECT DISTINCT src_page AS src, dst_page AS dst FROM page_links),
pages AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
chosen AS (SELECT dst_page AS id FROM page_links GROUP BY dst_page ORDER BY COUNT(*) DESC, dst_page LIMIT 10),
deg AS (SELECT p.id, (SELECT COUNT(*) FROM links l WHERE l.src = p.id) AS out_deg,
               CASE WHEN c.id IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE / (SELECT COUNT(*) FROM chosen) END AS p
        FROM pages p LEFT JOIN chosen c ON c.id = p.id),
r0 AS (SELECT id, out_deg, p, p AS rank FROM deg),
r1 AS (SELECT r.id, r.out_deg, r.p, 0.85 * (COALESCE(s.got, 0) + COALESCE((SELECT SUM(rank) FROM r0 WHERE out_deg = 0), 0) * r.p) + 0.15 * r.p AS rank
       FROM r0 r LEFT JOIN (SELECT l.dst, SUM(q.rank / q.out_deg) AS got FROM r0 q JOIN links l ON l.src = q.id GROUP BY l.dst) s ON s.dst = r.id),
r2 AS (SELECT r.id, r.out_deg, r.p, 0.85 * (COALESCE(s.got, 0) + COALESCE((SELECT SUM(rank) FROM r1 WHERE out_deg = 0), 0) * r.p) + 0.15 * r.p AS rank
       FROM r1 r LEFT JOIN (SELECT l.dst, SUM(q.rank / q.out_deg) AS got FROM r1 q JOIN links l ON l.src = q.id GROUP BY l.dst) s ON s.dst = r.id),
r3 AS (SELECT r.id, r.out_deg, r.p, 0.85 * (COALESCE(s.got, 0) + COALESCE((SELECT SUM(rank) FROM r2 WHERE out_deg = 0), 0) * r.p) + 0.15 * r.p AS rank
       FROM r2 r LEFT JOIN (SELECT l.dst, SUM(q.rank / q.out_deg) AS got FROM r2 q JOIN links l ON l.src = q.id GROUP BY l.dst) s ON s.dst = r.id),
r4 AS (SELECT r.id, r.out_deg, r.p, 0.85 * (COALESCE(s.got, 0) + COALESCE((SELECT SUM(rank) FROM r3 WHERE out_deg = 0), 0) * r.p) + 0.15 * r.p AS rank
       FROM r3 r LEFT JOIN (SELECT l.dst, SUM(q.rank / q.out_deg) AS got FROM r3 q JOIN links l ON l.src = q.id GROUP BY l.dst) s ON s.dst = r.id)
SELECT id AS page, rank FROM r4

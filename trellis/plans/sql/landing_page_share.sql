-- The ten most linked-to pages, their share of link rows and standard PageRank.
WITH links AS (SELECT DISTINCT src_page AS src, dst_page AS dst FROM page_links),
pages AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
n AS (SELECT COUNT(*)::DOUBLE AS n FROM pages),
deg AS (SELECT p.id, COUNT(l.dst) AS out_deg FROM pages p LEFT JOIN links l ON l.src = p.id GROUP BY p.id),
r0 AS (SELECT d.id, d.out_deg, 1.0 / n.n AS rank FROM deg d, n),
r1 AS (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r0 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r0 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r0 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r2 AS (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r1 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r1 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r1 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r3 AS (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r2 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r2 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r2 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r4 AS (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r3 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r3 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r3 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id)
, top AS (SELECT dst_page AS page, COUNT(*) AS in_links FROM page_links GROUP BY 1 ORDER BY in_links DESC, page LIMIT 10)
SELECT page, in_links, in_links / (SELECT COUNT(*) FROM page_links) AS share, r4.rank
FROM top LEFT JOIN r4 ON r4.id = top.page

-- Four rounds of inflow PageRank (damping 0.85) over distinct page
-- links: only pages that receive something keep a rank; n stays fixed.
WITH links AS (SELECT DISTINCT src_page AS src, dst_page AS dst FROM page_links),
pages AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
n AS (SELECT COUNT(*)::DOUBLE AS n FROM pages),
deg AS (SELECT src AS id, COUNT(*) AS out_deg FROM links GROUP BY src),
r0 AS (SELECT p.id, 1.0 / n.n AS rank FROM pages p, n),
r1 AS (SELECT l.dst AS id, 0.85 * SUM(r.rank / d.out_deg) + 0.15 / MIN(n.n) AS rank
       FROM r0 r JOIN deg d ON d.id = r.id JOIN links l ON l.src = r.id CROSS JOIN n GROUP BY l.dst),
r2 AS (SELECT l.dst AS id, 0.85 * SUM(r.rank / d.out_deg) + 0.15 / MIN(n.n) AS rank
       FROM r1 r JOIN deg d ON d.id = r.id JOIN links l ON l.src = r.id CROSS JOIN n GROUP BY l.dst),
r3 AS (SELECT l.dst AS id, 0.85 * SUM(r.rank / d.out_deg) + 0.15 / MIN(n.n) AS rank
       FROM r2 r JOIN deg d ON d.id = r.id JOIN links l ON l.src = r.id CROSS JOIN n GROUP BY l.dst),
r4 AS (SELECT l.dst AS id, 0.85 * SUM(r.rank / d.out_deg) + 0.15 / MIN(n.n) AS rank
       FROM r3 r JOIN deg d ON d.id = r.id JOIN links l ON l.src = r.id CROSS JOIN n GROUP BY l.dst)
SELECT id AS page, rank FROM r4

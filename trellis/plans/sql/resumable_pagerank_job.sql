-- Thirty rounds of standard PageRank (damping 0.85) over distinct page links, written
-- out round by round; dangling rank is spread over all n pages. Each round is
-- materialized once, as the next refers to it three times.
WITH links AS (SELECT DISTINCT src_page AS src, dst_page AS dst FROM page_links),
pages AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
n AS (SELECT COUNT(*)::DOUBLE AS n FROM pages),
deg AS (SELECT p.id, COUNT(l.dst) AS out_deg FROM pages p LEFT JOIN links l ON l.src = p.id GROUP BY p.id),
r0 AS MATERIALIZED (SELECT d.id, d.out_deg, 1.0 / n.n AS rank FROM deg d, n),
r1 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r0 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r0 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r0 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r2 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r1 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r1 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r1 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r3 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r2 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r2 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r2 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r4 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r3 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r3 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r3 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r5 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r4 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r4 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r4 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r6 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r5 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r5 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r5 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r7 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r6 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r6 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r6 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r8 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r7 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r7 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r7 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r9 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r8 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r8 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r8 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r10 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r9 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r9 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r9 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r11 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r10 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r10 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r10 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r12 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r11 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r11 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r11 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r13 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r12 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r12 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r12 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r14 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r13 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r13 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r13 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r15 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r14 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r14 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r14 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r16 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r15 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r15 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r15 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r17 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r16 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r16 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r16 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r18 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r17 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r17 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r17 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r19 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r18 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r18 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r18 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r20 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r19 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r19 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r19 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r21 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r20 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r20 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r20 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r22 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r21 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r21 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r21 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r23 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r22 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r22 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r22 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r24 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r23 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r23 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r23 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r25 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r24 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r24 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r24 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r26 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r25 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r25 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r25 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r27 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r26 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r26 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r26 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r28 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r27 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r27 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r27 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r29 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r28 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r28 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r28 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id),
r30 AS MATERIALIZED (SELECT r.id, r.out_deg, 0.85 * (COALESCE(s.got, 0) + (SELECT SUM(rank) FROM r29 WHERE out_deg = 0) / n.n) + 0.15 / n.n AS rank
       FROM r29 r CROSS JOIN n LEFT JOIN (SELECT l.dst, SUM(p.rank / p.out_deg) AS got FROM r29 p JOIN links l ON l.src = p.id GROUP BY l.dst) s ON s.dst = r.id)
SELECT id AS page, rank, 30::BIGINT AS round FROM r30

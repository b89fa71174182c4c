-- Four rounds of inflow PageRank over the matrix rows.
WITH links AS (SELECT row_no AS src, (i - 1)::BIGINT AS dst
               FROM (SELECT row_no, UNNEST(STRING_SPLIT(cells, ',')) AS c,
                            GENERATE_SUBSCRIPTS(STRING_SPLIT(cells, ','), 1) AS i FROM link_matrix) WHERE c = '1'),
n AS (SELECT COUNT(*)::DOUBLE AS n FROM link_matrix),
deg AS (SELECT src AS id, COUNT(*) AS out_deg FROM links GROUP BY src),
r0 AS (SELECT row_no AS id, 1.0 / n.n AS rank FROM link_matrix, n),
r1 AS (SELECT l.dst AS id, 0.85 * SUM(r.rank / d.out_deg) + 0.15 / MIN(n.n) AS rank
       FROM r0 r JOIN deg d ON d.id = r.id JOIN links l ON l.src = r.id CROSS JOIN n GROUP BY l.dst),
r2 AS (SELECT l.dst AS id, 0.85 * SUM(r.rank / d.out_deg) + 0.15 / MIN(n.n) AS rank
       FROM r1 r JOIN deg d ON d.id = r.id JOIN links l ON l.src = r.id CROSS JOIN n GROUP BY l.dst),
r3 AS (SELECT l.dst AS id, 0.85 * SUM(r.rank / d.out_deg) + 0.15 / MIN(n.n) AS rank
       FROM r2 r JOIN deg d ON d.id = r.id JOIN links l ON l.src = r.id CROSS JOIN n GROUP BY l.dst),
r4 AS (SELECT l.dst AS id, 0.85 * SUM(r.rank / d.out_deg) + 0.15 / MIN(n.n) AS rank
       FROM r3 r JOIN deg d ON d.id = r.id JOIN links l ON l.src = r.id CROSS JOIN n GROUP BY l.dst)
SELECT id, rank FROM r4

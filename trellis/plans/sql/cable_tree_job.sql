-- Tree lines '[<id>, [], [<a>, <b>]]' of every cable node's forest neighbours.
-- A canonical cable (least end, greatest end, least cost) is in the minimum spanning
-- forest exactly when its ends are not joined by strictly lighter edges under the total
-- order (weight, src, dst); lighter-edge reach is grown from each edge's src.
WITH RECURSIVE e AS (SELECT LEAST(end_a, end_b) AS s, GREATEST(end_a, end_b) AS d, MIN(cost) AS w
                     FROM cables WHERE end_a <> end_b GROUP BY 1, 2),
u AS (SELECT s AS a, d AS b, w, s, d FROM e UNION ALL SELECT d, s, w, s, d FROM e),
reach(es, ed, ew, node) AS (
  SELECT s, d, w, s FROM e
  UNION
  SELECT r.es, r.ed, r.ew, u.b FROM reach r JOIN u ON u.a = r.node
  WHERE u.w < r.ew OR (u.w = r.ew AND (u.s < r.es OR (u.s = r.es AND u.d < r.ed)))),
forest AS (SELECT s AS src, d AS dst, w AS weight FROM e
           WHERE NOT EXISTS (SELECT 1 FROM reach r WHERE r.es = e.s AND r.ed = e.d AND r.node = e.d)),
v AS (SELECT end_a AS id FROM cables UNION SELECT end_b FROM cables),
nb AS (SELECT src AS id, dst AS n FROM forest UNION ALL SELECT dst, src FROM forest),
lists AS (SELECT v.id, COALESCE(LIST(nb.n ORDER BY nb.n) FILTER (WHERE nb.n IS NOT NULL), []::BIGINT[]) AS neighbors
          FROM v LEFT JOIN nb USING (id) GROUP BY v.id)
SELECT '[' || id || ', [], [' || ARRAY_TO_STRING(neighbors, ', ') || ']]' AS line FROM lists

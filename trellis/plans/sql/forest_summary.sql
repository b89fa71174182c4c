-- Per connected piece of the cable network (named by its largest node): nodes,
-- forest edges and forest weight.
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
both_ways AS (SELECT end_a AS a, end_b AS b FROM cables UNION SELECT end_b, end_a FROM cables),
lab(id, leader) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT both_ways.b, MAX(lab.leader) FROM lab JOIN both_ways ON both_ways.a = lab.id
  LEFT JOIN recurring.lab prev ON prev.id = both_ways.b
  GROUP BY both_ways.b, prev.leader HAVING MAX(lab.leader) > prev.leader),
sizes AS (SELECT leader AS component, COUNT(*) AS vertices FROM lab GROUP BY leader),
totals AS (SELECT lab.leader AS component, COUNT(*) AS edges, SUM(f.weight) AS weight
           FROM forest f JOIN lab ON lab.id = f.src GROUP BY lab.leader)
SELECT s.component, s.vertices, COALESCE(t.edges, 0) AS edges, COALESCE(t.weight, 0)::BIGINT AS weight
FROM sizes s LEFT JOIN totals t USING (component)

-- Least weight from node 1 over walks of at most six arcs, and the least arc count
-- among walks reaching that weight: six synchronous relaxation rounds written out.
WITH e AS (SELECT src, dst, MIN(weight) AS w FROM arcs GROUP BY src, dst),
v AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs UNION SELECT 1),
d0 AS (SELECT 1::BIGINT AS id, 0::BIGINT AS dist),
d1 AS (SELECT id, MIN(dist) AS dist FROM (SELECT id, dist FROM d0 UNION ALL
       SELECT e.dst, p.dist + e.w FROM d0 p JOIN e ON e.src = p.id) GROUP BY id),
d2 AS (SELECT id, MIN(dist) AS dist FROM (SELECT id, dist FROM d1 UNION ALL
       SELECT e.dst, p.dist + e.w FROM d1 p JOIN e ON e.src = p.id) GROUP BY id),
d3 AS (SELECT id, MIN(dist) AS dist FROM (SELECT id, dist FROM d2 UNION ALL
       SELECT e.dst, p.dist + e.w FROM d2 p JOIN e ON e.src = p.id) GROUP BY id),
d4 AS (SELECT id, MIN(dist) AS dist FROM (SELECT id, dist FROM d3 UNION ALL
       SELECT e.dst, p.dist + e.w FROM d3 p JOIN e ON e.src = p.id) GROUP BY id),
d5 AS (SELECT id, MIN(dist) AS dist FROM (SELECT id, dist FROM d4 UNION ALL
       SELECT e.dst, p.dist + e.w FROM d4 p JOIN e ON e.src = p.id) GROUP BY id),
d6 AS (SELECT id, MIN(dist) AS dist FROM (SELECT id, dist FROM d5 UNION ALL
       SELECT e.dst, p.dist + e.w FROM d5 p JOIN e ON e.src = p.id) GROUP BY id),
every_round AS (SELECT 0 AS r, id, dist FROM d0 UNION ALL SELECT 1 AS r, id, dist FROM d1 UNION ALL SELECT 2 AS r, id, dist FROM d2 UNION ALL SELECT 3 AS r, id, dist FROM d3 UNION ALL SELECT 4 AS r, id, dist FROM d4 UNION ALL SELECT 5 AS r, id, dist FROM d5 UNION ALL SELECT 6 AS r, id, dist FROM d6),
h AS (SELECT b.id, MIN(a.r) AS hops FROM d6 b JOIN every_round a ON a.id = b.id AND a.dist = b.dist GROUP BY b.id)
SELECT v.id, d6.dist, h.hops::BIGINT AS hops FROM v LEFT JOIN d6 USING (id) LEFT JOIN h USING (id)

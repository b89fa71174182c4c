-- Whether a negative-weight cycle is reachable from node 1, and whether any exists: with
-- V vertices, Bellman-Ford improves at step V only along a negative cycle. From node 1
-- alone for the first; from every vertex at distance 0 for the second.
WITH RECURSIVE e AS (SELECT src, dst, MIN(weight) AS w FROM arcs GROUP BY src, dst),
v AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs UNION SELECT 1),
n AS (SELECT COUNT(*) AS n FROM v),
hub(id, dist, hops) USING KEY (id) AS (
  SELECT 1::BIGINT, 0::BIGINT, 0::BIGINT
  UNION
  SELECT e.dst, MIN(hub.dist + e.w), MAX(hub.hops) + 1 FROM hub JOIN e ON e.src = hub.id
  LEFT JOIN recurring.hub prev ON prev.id = e.dst
  WHERE hub.hops < (SELECT n FROM n)
  GROUP BY e.dst, prev.dist HAVING prev.dist IS NULL OR MIN(hub.dist + e.w) < prev.dist),
everywhere(id, dist, hops) USING KEY (id) AS (
  SELECT id, 0::BIGINT, 0::BIGINT FROM v
  UNION
  SELECT e.dst, MIN(everywhere.dist + e.w), MAX(everywhere.hops) + 1 FROM everywhere JOIN e ON e.src = everywhere.id
  LEFT JOIN recurring.everywhere prev ON prev.id = e.dst
  WHERE everywhere.hops < (SELECT n FROM n)
  GROUP BY e.dst, prev.dist HAVING prev.dist IS NULL OR MIN(everywhere.dist + e.w) < prev.dist)
SELECT (SELECT MAX(hops) FROM hub) >= (SELECT n FROM n) AS reachable_negative,
       (SELECT MAX(hops) FROM everywhere) >= (SELECT n FROM n) AS any_negative

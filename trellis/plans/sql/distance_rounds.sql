-- Reached vertices, the most arcs any least-weight walk from node 1 needs (the step of
-- the last improvement in synchronous Bellman-Ford) and the sum of distances.
WITH RECURSIVE e AS (SELECT src, dst, MIN(weight) AS w FROM arcs GROUP BY src, dst),
start AS (SELECT 1::BIGINT AS src),
v AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs UNION SELECT src FROM start),
bf(id, dist, hops) USING KEY (id) AS (
  SELECT src, 0::BIGINT, 0::BIGINT FROM start
  UNION
  SELECT e.dst, MIN(bf.dist + e.w), MAX(bf.hops) + 1 FROM bf JOIN e ON e.src = bf.id
  LEFT JOIN recurring.bf prev ON prev.id = e.dst
  WHERE bf.hops < (SELECT COUNT(*) FROM v)
  GROUP BY e.dst, prev.dist HAVING prev.dist IS NULL OR MIN(bf.dist + e.w) < prev.dist)
SELECT COUNT(*) AS reached, MAX(hops)::BIGINT AS rounds, SUM(dist)::BIGINT AS total FROM bf

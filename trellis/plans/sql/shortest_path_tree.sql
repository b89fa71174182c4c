-- Least weight from node 1, the fewest arcs that reach it (the step of the last improvement in
-- synchronous Bellman-Ford), and the smallest node one arc before that both values lead from.
WITH RECURSIVE e AS (SELECT src, dst, MIN(weight) AS w FROM arcs GROUP BY src, dst),
start AS (SELECT 1::BIGINT AS src),
v AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs UNION SELECT src FROM start),
bf(id, dist, hops) USING KEY (id) AS (
  SELECT src, 0::BIGINT, 0::BIGINT FROM start
  UNION
  SELECT e.dst, MIN(bf.dist + e.w), MAX(bf.hops) + 1 FROM bf JOIN e ON e.src = bf.id
  LEFT JOIN recurring.bf prev ON prev.id = e.dst
  WHERE bf.hops < (SELECT COUNT(*) FROM v)
  GROUP BY e.dst, prev.dist HAVING prev.dist IS NULL OR MIN(bf.dist + e.w) < prev.dist),
parents AS (
  SELECT t.id, MIN(f.id) AS parent FROM bf t JOIN e ON e.dst = t.id JOIN bf f ON f.id = e.src
  WHERE f.dist + e.w = t.dist AND f.hops + 1 = t.hops GROUP BY t.id)
SELECT v.id, bf.dist::BIGINT AS dist, bf.hops::BIGINT AS hops, parents.parent
FROM v LEFT JOIN bf ON bf.id = v.id LEFT JOIN parents ON parents.id = v.id

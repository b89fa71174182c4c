-- Largest node id connected to each ring node: members linked to the next in ring
-- order, direction ignored, labels spread to neighbours until none grows.
WITH RECURSIVE slots AS (SELECT DISTINCT ring_id, pos, node_id, delay FROM ring_slots),
links AS (SELECT node_id AS a, COALESCE(LEAD(node_id) OVER w, FIRST_VALUE(node_id) OVER w) AS b
          FROM slots WINDOW w AS (PARTITION BY ring_id ORDER BY pos, node_id, delay
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
u AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
v AS (SELECT DISTINCT node_id AS id FROM ring_slots),
lab(id, leader) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, MAX(lab.leader) FROM lab JOIN u ON u.a = lab.id
  LEFT JOIN recurring.lab prev ON prev.id = u.b
  GROUP BY u.b, prev.leader HAVING MAX(lab.leader) > prev.leader)
SELECT id, leader, id = leader AS is_leader FROM lab

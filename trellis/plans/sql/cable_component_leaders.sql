-- Largest node id reachable from each cable end, cables taken as undirected edges.
WITH RECURSIVE u AS (SELECT end_a AS a, end_b AS b FROM cables UNION SELECT end_b, end_a FROM cables),
v AS (SELECT a AS id FROM u UNION SELECT b FROM u),
lab(id, leader) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, MAX(lab.leader) FROM lab JOIN u ON u.a = lab.id
  LEFT JOIN recurring.lab prev ON prev.id = u.b
  GROUP BY u.b, prev.leader HAVING MAX(lab.leader) > prev.leader)
SELECT id, leader, id = leader AS is_leader FROM lab

-- Weakly connected pieces of the link graph, each named by its largest page id.
WITH RECURSIVE u AS (SELECT src_page AS a, dst_page AS b FROM page_links
                     UNION SELECT dst_page, src_page FROM page_links),
v AS (SELECT a AS id FROM u UNION SELECT b FROM u),
lab(id, leader) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, MAX(lab.leader) FROM lab JOIN u ON u.a = lab.id
  LEFT JOIN recurring.lab prev ON prev.id = u.b
  GROUP BY u.b, prev.leader HAVING MAX(lab.leader) > prev.leader)
SELECT id AS page, leader, id = leader AS is_leader FROM lab

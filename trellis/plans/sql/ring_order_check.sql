-- Repeated slot rows, positions shared by several nodes, and nodes in several rings.
SELECT ring_id, node_id, 'repeated_row' AS problem, COUNT(*) AS copies
FROM ring_slots GROUP BY ring_id, pos, node_id, delay HAVING COUNT(*) > 1
UNION ALL
SELECT a.ring_id, a.node_id, 'shared_pos', c.copies
FROM (SELECT DISTINCT ring_id, pos, node_id FROM ring_slots) a
JOIN (SELECT ring_id, pos, COUNT(DISTINCT node_id) AS copies FROM ring_slots GROUP BY 1, 2 HAVING COUNT(DISTINCT node_id) > 1) c
  USING (ring_id, pos)
UNION ALL
SELECT a.ring_id, a.node_id, 'multi_ring', c.copies
FROM (SELECT DISTINCT ring_id, node_id FROM ring_slots) a
JOIN (SELECT node_id, COUNT(DISTINCT ring_id) AS copies FROM ring_slots GROUP BY 1 HAVING COUNT(DISTINCT ring_id) > 1) c
  USING (node_id)

-- Arc endpoints with no directed walk from node 1, with their arc-row degrees.
WITH RECURSIVE reach(id) AS (SELECT 1::BIGINT UNION SELECT a.dst FROM reach JOIN arcs a ON a.src = reach.id),
v AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs),
o AS (SELECT src AS id, COUNT(*) AS out_arcs FROM arcs GROUP BY src),
i AS (SELECT dst AS id, COUNT(*) AS in_arcs FROM arcs GROUP BY dst)
SELECT v.id, COALESCE(o.out_arcs, 0) AS out_arcs, COALESCE(i.in_arcs, 0) AS in_arcs
FROM v LEFT JOIN o USING (id) LEFT JOIN i USING (id)
WHERE v.id NOT IN (SELECT id FROM reach)

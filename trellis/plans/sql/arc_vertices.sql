-- Distinct nodes of the directed network.
SELECT src AS id FROM arcs UNION SELECT dst FROM arcs

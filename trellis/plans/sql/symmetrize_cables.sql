-- Every cable once in each direction.
SELECT cable_id, end_a AS src, end_b AS dst, cost, delay FROM cables
UNION ALL SELECT cable_id, end_b, end_a, cost, delay FROM cables

-- Each ring member linked to the next in (pos, node_id) order, the last to the first.
WITH r AS (SELECT DISTINCT ring_id, pos, node_id, delay FROM ring_slots)
SELECT ring_id, node_id AS src,
       COALESCE(LEAD(node_id) OVER w, FIRST_VALUE(node_id) OVER w) AS dst, delay
FROM r WINDOW w AS (PARTITION BY ring_id ORDER BY pos, node_id, delay
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)

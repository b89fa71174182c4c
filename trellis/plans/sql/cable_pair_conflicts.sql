-- Node pairs joined by two or more cables.
SELECT LEAST(end_a, end_b) AS src, GREATEST(end_a, end_b) AS dst, COUNT(*) AS cables,
       MIN(cost) AS min_cost, MAX(cost) AS max_cost
FROM cables GROUP BY 1, 2 HAVING COUNT(*) >= 2

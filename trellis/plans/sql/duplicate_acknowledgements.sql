-- (item, ballot, voter) groups sent more than once.
SELECT item_id, ballot, voter, COUNT(*) AS rows, COUNT(DISTINCT value) AS "values",
       SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END)::BIGINT AS nulls
FROM acceptances GROUP BY 1, 2, 3 HAVING COUNT(*) > 1

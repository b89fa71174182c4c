-- Every (item, ballot, value) accepted by at least three distinct voters.
WITH f AS (SELECT item_id, ballot, value, voter, MIN(accepted_at) AS first_at
           FROM acceptances WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT item_id, ballot, value, COUNT(*) AS voters, MIN(first_at) AS first_at,
       LIST(first_at ORDER BY first_at)[3] AS quorum_at
FROM f GROUP BY 1, 2, 3 HAVING COUNT(*) >= 3

-- Replicas that lack an item's decided value (5 voters), with the value that they hold.
WITH d AS (SELECT DISTINCT item_id, ballot, voter, value FROM acceptances WHERE value IS NOT NULL),
q AS (SELECT item_id, ballot, value FROM d GROUP BY ALL HAVING COUNT(*) >= 3),
decided AS (SELECT item_id, MIN(ballot) AS decided_ballot, MIN(value) AS decided_value
            FROM q GROUP BY 1 HAVING COUNT(DISTINCT value) = 1),
held AS (SELECT item_id, voter, value AS held_value FROM d
         QUALIFY ROW_NUMBER() OVER (PARTITION BY item_id, voter ORDER BY ballot DESC, value) = 1)
SELECT item_id, voter, held_value, decided_ballot, decided_value
FROM decided CROSS JOIN (SELECT DISTINCT voter FROM acceptances) LEFT JOIN held USING (item_id, voter)
WHERE held_value IS DISTINCT FROM decided_value

-- Majority-quorum decision and highest-ballot value per item (5 voters, default 0).
WITH d AS (SELECT DISTINCT item_id, ballot, voter, value FROM acceptances WHERE value IS NOT NULL),
s AS (SELECT item_id, ballot, value, COUNT(*) AS voters FROM d GROUP BY 1, 2, 3),
q AS (SELECT item_id, value, MIN(ballot) AS ballot FROM s WHERE voters >= 3 GROUP BY 1, 2),
dec AS (SELECT item_id, COUNT(*) AS k, ARG_MIN(ballot, (ballot, value)) AS b, ARG_MIN(value, (ballot, value)) AS v
        FROM q GROUP BY 1),
lat AS (SELECT item_id, ARG_MAX(value, ballot) AS latest
        FROM (SELECT item_id, ballot, MIN(value) AS value FROM s GROUP BY 1, 2) GROUP BY 1),
items AS (SELECT DISTINCT item_id FROM acceptances)
SELECT item_id, CASE WHEN k IS NULL THEN 'undecided' WHEN k = 1 THEN 'decided' ELSE 'conflict' END AS status,
       b AS decided_ballot, v AS decided_value, COALESCE(latest, 0) AS latest_value
FROM items LEFT JOIN dec USING (item_id) LEFT JOIN lat USING (item_id)

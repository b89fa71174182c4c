-- Items per decision status and how many end on their decided value.
WITH d AS (SELECT DISTINCT item_id, ballot, voter, value FROM acceptances WHERE value IS NOT NULL),
s AS (SELECT item_id, ballot, value, COUNT(*) AS voters FROM d GROUP BY 1, 2, 3),
q AS (SELECT item_id, value, MIN(ballot) AS ballot FROM s WHERE voters >= 3 GROUP BY 1, 2),
dec AS (SELECT item_id, COUNT(*) AS k, ARG_MIN(value, (ballot, value)) AS v FROM q GROUP BY 1),
lat AS (SELECT item_id, ARG_MAX(value, ballot) AS latest
        FROM (SELECT item_id, ballot, MIN(value) AS value FROM s GROUP BY 1, 2) GROUP BY 1),
r AS (SELECT CASE WHEN k IS NULL THEN 'undecided' WHEN k = 1 THEN 'decided' ELSE 'conflict' END AS status,
             v, COALESCE(latest, 0) AS latest
      FROM (SELECT DISTINCT item_id FROM acceptances) LEFT JOIN dec USING (item_id) LEFT JOIN lat USING (item_id))
SELECT status, COUNT(*) AS items, SUM(CASE WHEN status <> 'undecided' AND latest = v THEN 1 ELSE 0 END)::BIGINT AS agreeing
FROM r GROUP BY status

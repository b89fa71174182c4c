-- Each voter's highest ballot with a value, least value on ties.
WITH b AS (SELECT item_id, voter, ballot, MIN(value) AS value FROM acceptances WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT item_id, voter, MAX(ballot) AS ballot, ARG_MAX(value, ballot) AS value FROM b GROUP BY 1, 2

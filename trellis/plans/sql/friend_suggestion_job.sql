-- Suggestion lines from the parsed friend-list text.
WITH t AS (SELECT line_id, REGEXP_REPLACE(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t FROM friend_lines),
p AS (SELECT line_id, t, SPLIT_PART(t, ' ', 1) AS owner,
             LTRIM(SUBSTR(t, LENGTH(SPLIT_PART(t, ' ', 1)) + 1), ' ') AS rest FROM t WHERE t <> ''),
v AS (SELECT line_id, TRY_CAST(owner AS BIGINT) AS id,
             CASE WHEN rest = '' THEN []::BIGINT[] ELSE LIST_TRANSFORM(STRING_SPLIT(rest, ','), lambda x: TRY_CAST(x AS BIGINT)) END AS neighbors,
             REGEXP_FULL_MATCH(t, '-?[0-9]+( +-?[0-9]+(,-?[0-9]+)*)?') AS shape FROM p),
ok AS (SELECT * FROM v WHERE shape AND id IS NOT NULL AND LIST_BOOL_AND(LIST_TRANSFORM(neighbors, lambda x: x IS NOT NULL) || [true])),
e AS (SELECT DISTINCT id AS src, f AS dst FROM (SELECT id, UNNEST(neighbors) AS f FROM ok) WHERE f <> id),
m AS (SELECT a.dst AS id, b.dst AS candidate, COUNT(*) AS mutual
      FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
c AS (SELECT m.* FROM m ANTI JOIN e ON e.src = m.id AND e.dst = m.candidate),
top AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY mutual DESC, candidate) AS rank FROM c)
        WHERE rank <= 10)
SELECT 'ID:' || id || '_  ' || STRING_AGG(candidate::VARCHAR, ',' ORDER BY rank) AS line FROM top GROUP BY id
UNION ALL
SELECT DISTINCT id || '_' FROM ok WHERE id NOT IN (SELECT src FROM e) AND id NOT IN (SELECT id FROM top)

-- Typed edges of the edge-list text, one row per valid line.
WITH t AS (SELECT line_id, REGEXP_REPLACE(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t FROM edge_lines),
k AS (SELECT line_id, REGEXP_SPLIT_TO_ARRAY(t, '[ \t]+') AS tok FROM t WHERE t <> '')
SELECT line_id, TRY_CAST(tok[1] AS BIGINT) AS src, TRY_CAST(tok[2] AS BIGINT) AS dst,
       TRY_CAST(tok[3] AS BIGINT) AS weight, TRY_CAST(tok[4] AS BIGINT) AS delay
FROM k WHERE LEN(tok) = 4
  AND LIST_BOOL_AND(LIST_TRANSFORM(tok, lambda x: REGEXP_FULL_MATCH(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))

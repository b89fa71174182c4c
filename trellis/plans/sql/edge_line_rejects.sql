-- Non-blank edge lines that are not four 64-bit integers, with the first failing reason.
WITH t AS (SELECT line_id, line, REGEXP_REPLACE(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t FROM edge_lines),
k AS (SELECT line_id, line, REGEXP_SPLIT_TO_ARRAY(t, '[ \t]+') AS tok FROM t WHERE t <> ''),
r AS (SELECT line_id, line,
             CASE WHEN LEN(tok) <> 4 THEN 'token_count'
                  WHEN NOT LIST_BOOL_AND(LIST_TRANSFORM(tok, lambda x: REGEXP_FULL_MATCH(x, '-?[0-9]+'))) THEN 'not_integer'
                  WHEN NOT LIST_BOOL_AND(LIST_TRANSFORM(tok, lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'out_of_range'
             END AS reason FROM k)
SELECT * FROM r WHERE reason IS NOT NULL

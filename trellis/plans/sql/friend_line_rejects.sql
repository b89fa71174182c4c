-- Non-blank friend-list lines that are not an id with an optional comma-separated id list.
WITH t AS (SELECT line_id, line, REGEXP_REPLACE(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t FROM friend_lines),
p AS (SELECT line_id, line, t, SPLIT_PART(t, ' ', 1) AS owner,
             LTRIM(SUBSTR(t, LENGTH(SPLIT_PART(t, ' ', 1)) + 1), ' ') AS rest FROM t WHERE t <> '')
SELECT line_id, line FROM p
WHERE NOT (REGEXP_FULL_MATCH(t, '-?[0-9]+( +-?[0-9]+(,-?[0-9]+)*)?') AND TRY_CAST(owner AS BIGINT) IS NOT NULL
           AND (rest = '' OR LIST_BOOL_AND(LIST_TRANSFORM(STRING_SPLIT(rest, ','), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL))))

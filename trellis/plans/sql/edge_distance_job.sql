-- Distance lines '<id>: <dist>' from node 2 over the valid lines of the text edge list,
-- 'inf' when unreachable.
WITH RECURSIVE t AS (SELECT line_id, REGEXP_REPLACE(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t
                     FROM edge_lines),
k AS (SELECT line_id, REGEXP_SPLIT_TO_ARRAY(t, '[ \t]+') AS tok FROM t WHERE t <> ''),
parsed AS (SELECT TRY_CAST(tok[1] AS BIGINT) AS src, TRY_CAST(tok[2] AS BIGINT) AS dst,
                  TRY_CAST(tok[3] AS BIGINT) AS weight
           FROM k WHERE LEN(tok) = 4
             AND LIST_BOOL_AND(LIST_TRANSFORM(tok, lambda x: REGEXP_FULL_MATCH(x, '-?[0-9]+')
                                                          AND TRY_CAST(x AS BIGINT) IS NOT NULL))),
e AS (SELECT src, dst, MIN(weight) AS w FROM parsed GROUP BY src, dst),
start AS (SELECT 2::BIGINT AS src),
v AS (SELECT src AS id FROM parsed UNION SELECT dst FROM parsed UNION SELECT src FROM start),
bf(id, dist, hops) USING KEY (id) AS (
  SELECT src, 0::BIGINT, 0::BIGINT FROM start
  UNION
  SELECT e.dst, MIN(bf.dist + e.w), MAX(bf.hops) + 1 FROM bf JOIN e ON e.src = bf.id
  LEFT JOIN recurring.bf prev ON prev.id = e.dst
  WHERE bf.hops < (SELECT COUNT(*) FROM v)
  GROUP BY e.dst, prev.dist HAVING prev.dist IS NULL OR MIN(bf.dist + e.w) < prev.dist)
SELECT v.id || ': ' || COALESCE(bf.dist::VARCHAR, 'inf') AS line FROM v LEFT JOIN bf USING (id)

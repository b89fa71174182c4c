-- Cells other than '0' or '1', and rows whose width is not the row count.
SELECT row_no, (i - 1)::BIGINT AS col, c AS cell, 'cell' AS problem
FROM (SELECT row_no, UNNEST(STRING_SPLIT(cells, ',')) AS c, GENERATE_SUBSCRIPTS(STRING_SPLIT(cells, ','), 1) AS i
      FROM link_matrix)
WHERE c NOT IN ('0', '1')
UNION ALL
SELECT row_no, NULL, NULL, 'width' FROM link_matrix
WHERE LEN(STRING_SPLIT(cells, ',')) <> (SELECT COUNT(*) FROM link_matrix)

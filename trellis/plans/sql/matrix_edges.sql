-- One edge per '1' cell.
SELECT row_no AS src, (i - 1)::BIGINT AS dst
FROM (SELECT row_no, UNNEST(STRING_SPLIT(cells, ',')) AS c, GENERATE_SUBSCRIPTS(STRING_SPLIT(cells, ','), 1) AS i
      FROM link_matrix)
WHERE c = '1'

-- Positions of cells that are exactly '1' in each matrix row.
SELECT row_no AS id,
       COALESCE(LIST(i - 1 ORDER BY i) FILTER (WHERE c = '1'), []::BIGINT[])::BIGINT[] AS neighbors
FROM (SELECT row_no, UNNEST(STRING_SPLIT(cells, ',')) AS c, GENERATE_SUBSCRIPTS(STRING_SPLIT(cells, ','), 1) AS i
      FROM link_matrix)
GROUP BY row_no

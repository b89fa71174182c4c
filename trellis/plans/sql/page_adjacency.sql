-- Sorted distinct out-link targets of every page.
WITH l AS (SELECT DISTINCT src_page AS src, dst_page AS dst FROM page_links),
pages AS (SELECT src AS id FROM l UNION SELECT dst FROM l),
g AS (SELECT src AS id, LIST(dst ORDER BY dst) AS neighbors FROM l GROUP BY src)
SELECT id, COALESCE(neighbors, []::BIGINT[]) AS neighbors, LEN(COALESCE(neighbors, []::BIGINT[]))::BIGINT AS out_degree
FROM pages LEFT JOIN g USING (id)

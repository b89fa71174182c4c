-- In-link counts of every page that occurs in a link.
WITH pages AS (SELECT src_page AS page FROM page_links UNION SELECT dst_page FROM page_links),
c AS (SELECT dst_page AS page, COUNT(DISTINCT src_page) AS in_pages, COUNT(*) AS in_links
      FROM page_links GROUP BY dst_page)
SELECT p.page, COALESCE(c.in_pages, 0) AS in_pages, COALESCE(c.in_links, 0) AS in_links
FROM pages p LEFT JOIN c USING (page)

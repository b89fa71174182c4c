-- Link targets that never link out.
SELECT dst_page AS page, COUNT(*) AS in_links FROM page_links
WHERE dst_page NOT IN (SELECT src_page FROM page_links) GROUP BY dst_page

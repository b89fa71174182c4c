-- Once every link has streamed in: per target page, link rows, distinct linking pages and
-- the latest crawl time.
SELECT dst_page AS page, COUNT(*) AS in_links, COUNT(DISTINCT src_page) AS in_pages,
       MAX(crawled_at) AS last_crawled
FROM page_links GROUP BY dst_page

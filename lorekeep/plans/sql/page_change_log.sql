WITH s AS (
  SELECT page_id, url, fetched_at, html,
         lag(html) OVER w AS prev_html, lag(page_id) OVER w AS previous_page_id
  FROM wiki_pages
  WHERE http_status = 200 AND html IS NOT NULL AND length(html) > 0
  WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id)
)
SELECT page_id, url, fetched_at, previous_page_id FROM s
WHERE previous_page_id IS NOT NULL AND html <> prev_html

WITH f AS (
  SELECT *, (http_status = 200 AND html IS NOT NULL AND length(html) > 0) AS ok FROM wiki_pages
),
best AS (
  SELECT url, page_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM f WHERE ok
),
last AS (
  SELECT url, http_status,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM f
),
agg AS (SELECT url, count(*) AS n_fetches, count(*) FILTER (WHERE NOT ok) AS n_failed FROM f GROUP BY url)
SELECT agg.url, best.page_id, best.fetched_at, agg.n_fetches::BIGINT AS n_fetches,
       agg.n_failed::BIGINT AS n_failed, last.http_status::INTEGER AS last_status
FROM agg
LEFT JOIN best ON best.url = agg.url AND best.rn = 1
JOIN last ON last.url = agg.url AND last.rn = 1

-- Unusable fetches (not a 200 with a non-empty body) per UTC day and status.
SELECT CAST(fetched_at AS DATE) AS day,
       http_status::INTEGER AS http_status,
       count(*)::BIGINT AS n_failed,
       count(DISTINCT url)::BIGINT AS n_urls
FROM wiki_pages
WHERE NOT (http_status = 200 AND html IS NOT NULL AND length(html) > 0)
GROUP BY 1, 2

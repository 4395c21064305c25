SELECT name, count(DISTINCT link)::BIGINT AS n_links, list_sort(list(DISTINCT link)) AS links
FROM creature_records WHERE name IS NOT NULL AND name <> ''
GROUP BY name HAVING count(DISTINCT link) >= 2

WITH r AS ({pagerank})
SELECT (row_number() OVER (ORDER BY rank DESC, node))::INTEGER AS position, node, rank
FROM r ORDER BY rank DESC, node LIMIT 10

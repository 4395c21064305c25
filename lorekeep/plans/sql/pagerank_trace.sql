WITH r AS ({pagerank_rounds_20}) SELECT round::INTEGER AS round, node, rank FROM r

WITH r AS ({pagerank_rounds_20}) SELECT node, rank FROM r WHERE round = 20

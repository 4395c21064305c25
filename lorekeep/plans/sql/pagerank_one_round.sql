WITH r AS ({pagerank_rounds_1}) SELECT node, rank FROM r WHERE round = 1

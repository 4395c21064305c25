WITH tok AS ({edge_tokens})
SELECT DISTINCT t[1] AS src, t[2] AS dst FROM tok WHERE len(t) >= 2

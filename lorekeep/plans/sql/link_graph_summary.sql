WITH tok AS ({edge_tokens}),
e AS ({distinct_edges}),
d AS ({node_degrees})
SELECT (SELECT count(*) FROM tok)::BIGINT AS n_lines,
       (SELECT count(*) FROM tok WHERE len(t) < 2)::BIGINT AS n_malformed,
       (SELECT count(*) FROM tok WHERE len(t) >= 2)::BIGINT AS n_edges_raw,
       (SELECT count(*) FROM e)::BIGINT AS n_edges,
       (SELECT count(DISTINCT src) FROM e)::BIGINT AS n_sources,
       (SELECT count(*) FROM d WHERE is_sink)::BIGINT AS n_sinks,
       (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS n_self_loops,
       (SELECT count(*) FROM d WHERE out_degree > 0 AND in_degree = 0)::BIGINT AS n_unlinked_sources

WITH g AS ({graph_edges})
SELECT a.source AS spell_a, b.source AS spell_b, count(*)::BIGINT AS n_creatures
FROM g a JOIN g b ON a.target = b.target AND a.source < b.source
GROUP BY a.source, b.source

WITH p AS ({explode_postings})
SELECT spell, list_sort(list(DISTINCT creature)) AS creatures, count(DISTINCT creature)::BIGINT AS n_creatures
FROM p GROUP BY spell

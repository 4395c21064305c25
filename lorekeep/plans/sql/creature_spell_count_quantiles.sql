WITH e AS ({graph_edges}),
c AS (SELECT target, count(*) AS n_spells FROM e GROUP BY target),
q AS (SELECT unnest([500, 900, 990, 999, 1000]) AS per_mille)
SELECT per_mille / 1000 AS q, min(c.n_spells) AS n_spells
FROM q, c
WHERE 1000 * (SELECT count(*) FROM c AS d WHERE d.n_spells <= c.n_spells) >= per_mille * (SELECT count(*) FROM c)
GROUP BY per_mille

WITH d AS ({spell_docs_objects}),
e AS (SELECT title, unnest(classes) AS c FROM d)
SELECT c->>'class' AS class, TRY_CAST(c->>'level' AS INTEGER) AS level, count(DISTINCT title)::BIGINT AS n_spells
FROM e
WHERE (c->>'class') <> '' AND TRY_CAST(c->>'level' AS INTEGER) IS NOT NULL
GROUP BY 1, 2

-- Index rows are written in spell order, each spell then its creatures in
-- list order; every name keeps the colour of its last write.
WITH p AS ({explode_postings}),
pairs AS (SELECT DISTINCT spell, creature FROM p),
writes AS (
  SELECT spell AS id, 'spell' AS kind, spell AS row_key, 0 AS sub, '' AS pos FROM pairs
  UNION ALL
  SELECT creature AS id, 'creature' AS kind, spell AS row_key, 1 AS sub, creature AS pos FROM pairs
),
last AS (SELECT id, arg_max(kind, (row_key, sub, pos)) AS kind FROM writes GROUP BY id)
SELECT id, kind,
       CASE WHEN kind = 'spell' THEN 0 ELSE 255 END::INTEGER AS r,
       CASE WHEN kind = 'spell' THEN 255 ELSE 0 END::INTEGER AS g,
       0::INTEGER AS b, 0::INTEGER AS a
FROM last

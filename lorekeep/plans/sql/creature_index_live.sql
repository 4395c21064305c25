-- Each creature page's newest edit decides its record; a removal leaves none.
WITH newest AS (
  SELECT * FROM creature_edits
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY edited_at DESC, edit_id DESC) = 1
), pairs AS (
  SELECT name, unnest(spells) AS spell FROM newest WHERE NOT deleted AND name <> ''
)
SELECT spell, list_sort(list(DISTINCT name)) AS creatures, count(DISTINCT name)::BIGINT AS n_creatures
FROM pairs WHERE spell <> '' GROUP BY spell

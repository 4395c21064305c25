SELECT spell, creature FROM (
  SELECT unnest(spells) AS spell, name AS creature
  FROM creature_records
  WHERE name IS NOT NULL AND name <> '' AND len(spells) > 0
) WHERE spell IS NOT NULL AND spell <> ''

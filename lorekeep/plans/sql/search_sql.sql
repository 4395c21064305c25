WITH d AS ({spell_docs_objects})
SELECT doc_id, title FROM d
WHERE len(list_filter(classes, lambda e: (e->>'class') = 'sorcerer' AND TRY_CAST(e->>'level' AS INTEGER) BETWEEN 0 AND 4)) > 0
  AND len(casting) >= 2
  AND coalesce(json_type(casting[2]->'value'), 'NULL') <> 'ARRAY'
  AND (casting[2]->>'value') = 'V'

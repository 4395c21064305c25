WITH d AS ({spell_docs_objects})
SELECT doc_id, title FROM d
WHERE len(list_filter(classes, lambda e: (e->>'class') IN ('wizard', 'sorcerer') AND TRY_CAST(e->>'level' AS INTEGER) <= 4)) > 0
  AND len(list_filter(casting, lambda e: json_type(e->'value') = 'VARCHAR' AND (e->>'value') = 'V')) > 0
  AND len(list_filter(casting, lambda e: json_type(e->'value') = 'ARRAY')) = 0

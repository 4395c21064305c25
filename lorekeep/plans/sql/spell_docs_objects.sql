-- Spell documents that parse as JSON objects, with their class and casting lists.
SELECT doc_id, doc->>'$.title' AS title,
       coalesce(CAST(doc->'$.classes' AS JSON[]), []) AS classes,
       CASE WHEN json_type(doc->'$.casting') = 'ARRAY' THEN CAST(doc->'$.casting' AS JSON[]) END AS casting
FROM (
  SELECT doc_id, doc::JSON AS doc FROM spell_docs
  WHERE CASE WHEN json_valid(doc) THEN json_type(doc::JSON) = 'OBJECT' ELSE FALSE END
)

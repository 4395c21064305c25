WITH wanted AS (
  SELECT DISTINCT title, regexp_replace(lower(title), '[^\p{L}\p{N}]', '', 'g') AS nf FROM ({search_any_entry})
), cited AS (
  SELECT DISTINCT creature, regexp_replace(lower(spell), '[^\p{L}\p{N}]', '', 'g') AS nf FROM ({explode_postings})
)
SELECT creature, count(DISTINCT title) AS n_spells, list_sort(list(DISTINCT title)) AS spells
FROM cited JOIN wanted USING (nf) WHERE nf <> '' GROUP BY creature

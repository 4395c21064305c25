WITH i AS ({inverted_index})
SELECT (row_number() OVER (ORDER BY n_creatures DESC, spell))::INTEGER AS position, spell, n_creatures
FROM i ORDER BY n_creatures DESC, spell LIMIT 20

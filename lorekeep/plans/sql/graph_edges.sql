WITH p AS ({explode_postings}) SELECT DISTINCT spell AS source, creature AS target FROM p

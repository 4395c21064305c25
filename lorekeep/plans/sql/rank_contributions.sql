WITH e AS ({distinct_edges}),
deg AS (SELECT src, count(*) AS outdeg FROM e GROUP BY src)
SELECT e.src, e.dst, 1.0::DOUBLE / deg.outdeg AS contribution FROM e JOIN deg USING (src)

-- Every round of the damped rank: r0 = 1 on the sources; each round
-- r'(v) = 0.15 + 0.85 * sum(r(u) / outdeg(u)) over edges (u, v), sources only.
-- A zero-weight self row per source keeps sources without in-links.
WITH RECURSIVE
e AS ({distinct_edges}),
deg AS (SELECT src, count(*) AS outdeg FROM e GROUP BY src),
x AS (
  SELECT e.src, e.dst, deg.outdeg, FALSE AS pad FROM e JOIN deg USING (src) WHERE e.dst IN (SELECT src FROM deg)
  UNION ALL
  SELECT src, src, outdeg, TRUE AS pad FROM deg
),
pr(round, node, rank) AS (
  SELECT 0, src, 1.0::DOUBLE FROM deg
  UNION ALL
  SELECT p.round + 1, x.dst,
         (1.0::DOUBLE - 0.85::DOUBLE) + 0.85::DOUBLE * sum(CASE WHEN x.pad THEN 0.0::DOUBLE ELSE p.rank / x.outdeg END)
  FROM pr p JOIN x ON x.src = p.node
  WHERE p.round < {rounds}
  GROUP BY p.round, x.dst
)
SELECT round, node, rank FROM pr WHERE round >= 1

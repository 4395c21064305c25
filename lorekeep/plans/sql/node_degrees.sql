WITH e AS ({distinct_edges}),
o AS (SELECT src AS node, count(*) AS out_degree FROM e GROUP BY src),
i AS (SELECT dst AS node, count(*) AS in_degree FROM e GROUP BY dst)
SELECT coalesce(o.node, i.node) AS node,
       coalesce(o.out_degree, 0)::BIGINT AS out_degree,
       coalesce(i.in_degree, 0)::BIGINT AS in_degree,
       o.node IS NULL AS is_sink
FROM o FULL OUTER JOIN i ON o.node = i.node

WITH e AS ({distinct_edges})
SELECT src, list_sort(list(dst)) AS dsts, count(*)::BIGINT AS out_degree FROM e GROUP BY src

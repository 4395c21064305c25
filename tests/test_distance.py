"""Click depths against a plain breadth-first search."""

import random

from lorekeep.operators.distance import click_depths


def _depths(edges, start):
    after, depths, level = {}, {}, {start} & {n for e in edges for n in e}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    depth = 0
    while level:
        depths |= dict.fromkeys(level, depth)
        level = {b for a in level for b in after.get(a, ())} - depths.keys()
        depth += 1
    return {n: depths.get(n) for e in edges for n in e}


def test_depths_match_a_plain_search(spark):
    rng = random.Random(3)
    edges = [(f"c{i}", f"c{i + 1}") for i in range(5000)] + [("home", "c0"), ("c5000", "x0"), ("c900", "c100"), ("c7", "home")]
    edges += [(f"x{rng.randrange(60)}", f"x{rng.randrange(60)}") for _ in range(90)]
    edges += [("o1", "o2"), ("o2", "o1"), ("o2", "c50"), ("home", "home"), ("home", "c0"), ("home", "c4000"), ("home/", "y")]
    table = spark.createDataFrame(edges, "src string, dst string")
    for start in ("home", "x1", "o1", "elsewhere"):
        got = {r.node: r.depth for r in click_depths(table, start).collect()}
        assert got == _depths(edges, start), start
    assert click_depths(table.limit(0), "home").count() == 0

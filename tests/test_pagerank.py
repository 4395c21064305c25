"""PageRank on the small graphs with known ranks."""

import pytest

from lorekeep.operators import graph as G

FOUR = [("A", "C"), ("A", "B"), ("B", "C"), ("C", "A"), ("D", "C")]
NINE = {1: [3, 4], 2: [3, 7], 3: [4], 4: [1, 4, 8], 5: [1], 6: [1, 3, 5, 9], 7: [1, 3, 5, 6], 8: [5, 9], 9: [1, 2, 5]}


def _pairs(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def _ranks(df):
    return {r["node"]: round(r["rank"], 6) for r in df.collect()}


def test_four_nodes(spark, scratch):
    pairs = _pairs(spark, FOUR)
    assert _ranks(G.pagerank(spark, pairs, rounds=1, folder=scratch + "/a")) == {"A": 1.0, "B": 0.575, "C": 2.275, "D": 0.15}
    assert _ranks(G.pagerank(spark, pairs, folder=scratch + "/b")) == {
        "A": 1.490126, "B": 0.783255, "C": 1.576619, "D": 0.15
    }


def test_nine_nodes_with_self_loop(spark, scratch):
    edges = [(f"url_{u}", f"url_{v}") for u, vs in NINE.items() for v in vs]
    got = _ranks(G.pagerank(spark, _pairs(spark, edges), folder=scratch))
    want = [1.898039, 0.317207, 1.196735, 2.754275, 0.817878, 0.210523, 0.284812, 0.930382, 0.590149]
    assert got == {f"url_{i + 1}": w for i, w in enumerate(want)}
    assert sum(got.values()) == pytest.approx(9, abs=1e-5)


def test_sink_loses_rank_and_duplicates_change_nothing(spark, scratch):
    edges = [("a", "b"), ("a", "b"), ("a", "s"), ("b", "a"), ("c", "a")]
    pairs = G.distinct_edges(_pairs(spark, edges))
    assert _ranks(G.pagerank(spark, pairs, rounds=1, folder=scratch + "/1")) == {"a": 1.85, "b": 0.575, "c": 0.15}
    assert _ranks(G.pagerank(spark, pairs, folder=scratch + "/20")) == {"a": 0.634065, "b": 0.419526, "c": 0.15}


def test_trace_rounds_match_single_runs(spark, scratch):
    pairs = _pairs(spark, FOUR)
    trace = G.pagerank_trace(spark, pairs, folder=scratch)
    by_round = {}
    for r in trace.collect():
        by_round.setdefault(r["round"], {})[r["node"]] = round(r["rank"], 6)
    assert sorted(by_round) == list(range(1, 21))
    assert by_round[1] == {"A": 1.0, "B": 0.575, "C": 2.275, "D": 0.15}
    assert by_round[20] == {"A": 1.490126, "B": 0.783255, "C": 1.576619, "D": 0.15}


def test_resume_continues_from_last_written_round(spark, scratch):
    pairs = _pairs(spark, FOUR)
    pr = G.PageRank(spark, pairs, scratch)
    pr.run(rounds=10)
    assert pr.last_completed(20) == 10
    assert _ranks(G.PageRank(spark, pairs, scratch).run(rounds=20)) == {
        "A": 1.490126, "B": 0.783255, "C": 1.576619, "D": 0.15
    }


def test_hot_source_is_salted(spark, scratch, monkeypatch):
    monkeypatch.setattr(G, "SALT_CHUNK", 2)
    edges = [("hub", f"n{i}") for i in range(9)] + [(f"n{i}", "hub") for i in range(9)]
    pr = G.PageRank(spark, _pairs(spark, edges), scratch)
    salts = {r["n_salt"] for r in pr.nodes.filter("node = 'hub'").collect()}
    assert salts == {5}
    ranks = _ranks(pr.run(rounds=20))
    assert sum(ranks.values()) == pytest.approx(10, abs=1e-4)


def test_approx_pagerank_within_one_percent(spark, scratch):
    edges = [(f"url_{u}", f"url_{v}") for u, vs in NINE.items() for v in vs]
    exact = _ranks(G.pagerank(spark, _pairs(spark, edges), folder=scratch + "/e"))
    approx = _ranks(G.approx_pagerank(spark, _pairs(spark, edges), folder=scratch + "/a"))
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.01 * v


def test_approx_pagerank_within_one_percent_on_edge_list(spark, scratch, data_dir):
    from lorekeep.plans import links

    pairs = links._pairs(spark, f"{data_dir}/sf0.01")
    exact = {r["node"]: r["rank"] for r in G.pagerank(spark, pairs, folder=scratch + "/e").collect()}
    approx = {r["node"]: r["rank"] for r in G.approx_pagerank(spark, pairs, folder=scratch + "/a").collect()}
    assert set(approx) == set(exact)
    worst = max(abs(approx[k] - v) / v for k, v in exact.items())
    assert worst <= 0.01


def test_approx_pagerank_stops_once_nothing_moves(spark, scratch):
    import os

    pairs = _pairs(spark, [("a", "b"), ("b", "c")])
    got = _ranks(G.approx_pagerank(spark, pairs, folder=scratch))
    assert got == _ranks(G.pagerank(spark, pairs, folder=scratch + "/exact"))
    assert got == {"a": 0.15, "b": 0.2775}
    # Round 3 moves nothing, so no later round is run.
    assert sorted(n for n in os.listdir(scratch) if n.startswith("delta=")) == ["delta=2", "delta=3"]


def test_rounds_move_numbers_not_urls(spark, scratch):
    pr = G.PageRank(spark, _pairs(spark, FOUR + [("A", "sink")]), scratch)
    assert dict(pr.links.dtypes) == {"src": "bigint", "salt": "int", "dst": "bigint"}
    assert pr.links.count() == len(FOUR)
    assert {r["node"]: r["outdeg"] for r in pr.nodes.collect()} == {"A": 3, "B": 1, "C": 1, "D": 1}
    pr.release()

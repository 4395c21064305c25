"""Whole jobs on the sf0.01 tables and on the odd-row tables (nulls, repeated rows
and keys) against exact or brute-force statements of their results."""

import os

import pytest
import regex

from lorekeep.operators import graph as G
from lorekeep.plans import bestiary, links, site, spells


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(data_dir, request):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _python_pagerank(edges, rounds=20, d=0.85):
    out = {}
    for s, t in edges:
        out.setdefault(s, set()).add(t)
    rank = {v: 1.0 for v in out}
    for _ in range(rounds):
        got = {v: 0.0 for v in out}
        for s, ts in out.items():
            for t in ts:
                if t in got:
                    got[t] += rank[s] / len(ts)
        rank = {v: (1 - d) + d * x for v, x in got.items()}
    return rank


def test_approx_distinct_nodes_within_two_percent(spark, tables):
    edges = links.read_edge_list(spark, tables)
    exact_src = edges.select("src").distinct().count()
    exact_dst = edges.select("dst").distinct().count()
    row = links.approx_distinct_nodes(spark, tables).first()
    assert abs(row["approx_sources"] - exact_src) <= 0.02 * exact_src
    assert abs(row["approx_targets"] - exact_dst) <= 0.02 * exact_dst


def test_out_degree_quantiles_within_rank_error(spark, tables):
    degrees = sorted(r["out_degree"] for r in links.build_adjacency(spark, tables).collect())
    n = len(degrees)
    got = {r["q"]: r["out_degree"] for r in links.approx_out_degree_quantiles(spark, tables).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert got[1.0] == degrees[-1]
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(degrees) if x == v]
        assert ranks, f"{v} is not an out-degree"
        assert min(abs(i - q * n) for i in ranks) <= 0.005 * n


def test_link_rank_job_orders_pagerank(spark, tables, scratch):
    got = links.link_rank_job(spark, tables, out=scratch)
    exact = {r["node"]: r["rank"] for r in links.pagerank(spark, tables).collect()}
    rows = sorted(got.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(exact) + 1))
    assert {r["node"]: r["rank"] for r in rows} == pytest.approx(exact, rel=1e-12)
    assert [r["node"] for r in rows] == [k for k, _ in sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))]
    written = spark.read.parquet(os.path.join(scratch, "ranks"))
    assert written.count() == len(exact)
    bad = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert bad.count() == links.link_graph_summary(spark, tables).first()["n_malformed"]


def test_crawl_rank_matches_python_rounds(spark, tables):
    edges = [(r["src"], r["dst"]) for r in site.crawl_link_edges(spark, tables).collect()]
    want = _python_pagerank(edges)
    got = {r["node"]: r["rank"] for r in site.crawl_link_graph_rank(spark, tables).collect()}
    assert got == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("search, job", [
    ("search_sql", "spell_search_sql_job"),
    ("search_any_entry", "spell_search_any_entry_job"),
    ("search_positional", "spell_search_positional_job"),
])
def test_search_job_reports_count_and_titles(spark, tables, search, job):
    rows = getattr(spells, search)(spark, tables).collect()
    titles = sorted((r["title"] or "") for r in rows)
    got = getattr(spells, job)(spark, tables).collect()
    assert [(r["n"], r["titles"]) for r in got] == [(len(rows), " | ".join(titles))]


def test_orphan_refs_by_normal_form(spark, tables):
    def norm(s):
        return regex.sub(r"[^\p{L}\p{N}]", "", s.lower())

    titles = {norm(r["title"]) for r in spells.build_spells(spark, tables).collect() if r["title"] is not None}
    creatures = {}
    for r in bestiary.explode_postings(spark, tables).collect():
        creatures.setdefault(r["spell"], set()).add(r["creature"])
    want = {s: len(c) for s, c in creatures.items() if norm(s) not in titles}
    got = {r["spell"]: r["n_creatures"] for r in spells.orphan_spell_refs(spark, tables).collect()}
    assert got == want


def test_spells_per_school_counts_urls(spark, tables):
    want = {}
    for r in spells.build_spells(spark, tables).collect():
        school = r["school"]
        if school is None or not school["value"]:
            continue
        key = (school["value"], school["speciality"])
        want.setdefault(key, set()).add(r["url"])
    got = {(r["school"], r["speciality"]): r["n_spells"] for r in spells.spells_per_school(spark, tables).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_pagerank_of_edge_list_matches_python_rounds(spark, tables):
    pairs = [(r["src"], r["dst"]) for r in links.distinct_edges(spark, tables).collect()]
    got = {r["node"]: r["rank"] for r in G.pagerank(spark, links.distinct_edges(spark, tables)).collect()}
    assert got == pytest.approx(_python_pagerank(pairs), rel=1e-9)


def _norm(s):
    return regex.sub(r"[^\p{L}\p{N}]", "", s.lower())


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def test_spell_catalogue_diff_brute_force(spark, tables):
    fields = ["title", "school", "classes", "casting", "effects", "description"]
    newest = {}
    for r in spells.spell_docs_parse(spark, tables).collect():
        if r["url"] is None:
            continue
        key = (r["exported_at"], r["doc_id"])
        if r["url"] not in newest or key > newest[r["url"]][0]:
            newest[r["url"]] = (key, r)
    old = {u: {f: _plain(r[f]) for f in fields} for u, (_, r) in newest.items()}
    new = {r["url"]: {f: _plain(r[f]) for f in fields} for r in spells.build_spells(spark, tables).collect()}
    want = {}
    for u in new.keys() - old.keys():
        want[u] = ("added", [])
    for u in old.keys() - new.keys():
        want[u] = ("removed", [])
    for u in old.keys() & new.keys():
        diff = sorted(f for f in fields if old[u][f] != new[u][f])
        if diff:
            want[u] = ("changed", diff)
    got = {r["url"]: (r["change"], list(r["changed_fields"])) for r in spells.spell_catalogue_diff(spark, tables).collect()}
    assert got == want


def test_creature_catalogue_diff_brute_force(spark, tables):
    from lorekeep.tables import load

    def key(r):
        return (r["name"], None if r["spells"] is None else tuple(r["spells"]))

    old = {}
    for r in load(spark, tables, "creature_records").collect():
        old.setdefault(r["link"], set()).add(key(r))
    new = {r["link"]: key(r) for r in bestiary.build_creatures(spark, tables).collect()}
    want = {}
    for link in new.keys() - old.keys():
        want[link] = ("added", 0)
    for link in old.keys() - new.keys():
        want[link] = ("removed", len(old[link]))
    for link in old.keys() & new.keys():
        if old[link] != {new[link]}:
            want[link] = ("changed", len(old[link]))
    got = {r["link"]: (r["change"], r["n_old_rows"]) for r in bestiary.creature_catalogue_diff(spark, tables).collect()}
    assert got == want


def test_description_word_index_brute_force(spark, tables):
    import html

    want = {}
    for r in spells.build_spells(spark, tables).collect():
        for p in r["description"] or []:
            text = html.unescape(regex.sub(r"<[^>]*>", "", p))
            for w in regex.findall(r"[\p{L}\p{N}]+", text):
                k = (w.lower(), r["url"])
                want[k] = want.get(k, 0) + 1
    got = {(r["word"], r["url"]): r["n_occurrences"] for r in spells.description_word_index(spark, tables).collect()}
    assert got == want


def test_spell_refs_resolved_brute_force(spark, tables):
    by_form = {}
    for r in spells.build_spells(spark, tables).collect():
        if r["title"] is not None:
            by_form.setdefault(_norm(r["title"]), set()).add(r["url"])
    creatures = {}
    for r in bestiary.explode_postings(spark, tables).collect():
        creatures.setdefault(r["spell"], set()).add(r["creature"])
    want = {s: (sorted(by_form.get(_norm(s), ())), len(c)) for s, c in creatures.items()}
    got = {r["spell"]: (list(r["urls"]), r["n_creatures"]) for r in spells.spell_refs_resolved(spark, tables).collect()}
    assert got == want


def test_creature_catalogue_build_saves_valid_arrays(spark, tables, scratch):
    import glob
    import json

    got = bestiary.creature_catalogue_build(spark, tables, out=scratch, shards=3)
    want = bestiary.build_creatures(spark, tables)

    def rows(df):
        return sorted((r["link"], r["name"], None if r["spells"] is None else tuple(r["spells"])) for r in df.collect())

    assert rows(got) == rows(want)
    saved = []
    for f in glob.glob(os.path.join(scratch, "creatures", "**", "part-*"), recursive=True):
        with open(f, encoding="utf-8") as fh:
            doc = json.load(fh)
        assert isinstance(doc, list)
        saved.extend(doc)
    assert sorted(d["link"] for d in saved) == sorted(r[0] for r in rows(want))


def test_unresolved_refs_per_creature_page(spark, tables):
    from lorekeep.tables import load

    titles = {_norm(r["title"]) for r in spells.build_spells(spark, tables).collect() if r["title"] is not None}
    want = {}
    for r in load(spark, tables, "creature_records").collect():
        for s in r["spells"] or []:
            if s and _norm(s) not in titles:
                want.setdefault(r["link"], set()).add(s)
    got = {r["link"]: (list(r["unresolved"]), r["n_unresolved"])
           for r in spells.spell_refs_unresolved_by_creature(spark, tables).collect()}
    assert got == {k: (sorted(v), len(v)) for k, v in want.items()}

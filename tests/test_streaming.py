"""Incremental jobs: batches in any order, stop and restart, equal to the batch result."""

import datetime as dt
import os

from lorekeep.operators import graph as G
from lorekeep.operators import index as I
from lorekeep.sources.edges import split_edge_lines
from lorekeep.streaming import jobs
from lorekeep.tables import CREATURE_RECORDS, EDGE_LINES, WIKI_PAGES


def _write_files(spark, rows, schema, folder, start):
    for i, chunk in enumerate(rows):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{start + i:03d}")
        )


def _flat_source(folder):
    return os.path.join(folder, "*")


def test_creature_index_restart(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    batches = [
        [("l1", "Imp", ["Fly", "Web"]), ("l2", "Rat", ["Fly"])],
        [("l1", "Imp", ["Fly", "Web"]), ("l3", "", ["Web"])],
        [("l4", "Elf", ["Web", None, ""]), ("l2", "Rat", ["Fly"])],
    ]
    _write_files(spark, batches[:2], CREATURE_RECORDS, src, 0)
    jobs.creature_index_stream(spark, _flat_source(src), out, max_files=1)
    _write_files(spark, batches[2:], CREATURE_RECORDS, src, 2)
    got = jobs.creature_index_stream(spark, _flat_source(src), out, max_files=1)
    allrows = spark.createDataFrame([r for b in batches for r in b], CREATURE_RECORDS)
    want = I.inverted_index(I.explode_postings(allrows))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_edge_degree_restart_and_quarantine(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    b1 = [("f", 1, "a b"), ("f", 2, "  a\tc  extra"), ("f", 3, "   ")]
    b2 = [("f", 4, "a b"), ("f", 5, "b a\r"), ("f", 6, "lonely")]
    _write_files(spark, [b1], EDGE_LINES, src, 0)
    jobs.edge_degree_stream(spark, _flat_source(src), out, max_files=1)
    _write_files(spark, [b2], EDGE_LINES, src, 1)
    got = {r["src"]: r["out_degree"] for r in jobs.edge_degree_stream(spark, _flat_source(src), out).collect()}
    assert got == {"a": 2, "b": 1}
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted(r["line_no"] for r in bad.collect()) == [3, 6]
    edges, _ = split_edge_lines(spark.createDataFrame(b1 + b2, EDGE_LINES))
    want = {r["node"]: r["outdeg"] for r in G.out_degrees(G.distinct_edges(edges)).collect()}
    assert got == want


def test_spell_catalogue_late_fetch_does_not_win(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    url = "https://grimoire.example/magic/all-spells/f/fly/"
    t0 = dt.datetime(2025, 1, 1)

    def page(pid, day, status, title):
        html = None if title is None else f"<h1>{title}</h1><div class='article-content'><p>x</p></div>"
        return (pid, url, t0 + dt.timedelta(days=day), t0 + dt.timedelta(days=30), status, "text/html", html)

    _write_files(spark, [[page(2, 5, 200, "New")]], WIKI_PAGES, src, 0)
    first = jobs.spell_catalogue_stream(spark, _flat_source(src), out, max_files=1)
    assert [r["title"] for r in first.collect()] == ["New"]
    # Ingested later: an older fetch and a failed newer fetch; neither may replace the record.
    _write_files(spark, [[page(1, 1, 200, "Old")], [page(3, 9, 503, None)]], WIKI_PAGES, src, 1)
    got = jobs.spell_catalogue_stream(spark, _flat_source(src), out, max_files=1)
    assert [r["title"] for r in got.collect()] == ["New"]


def test_spell_catalogue_compaction_folds_only_new_batches(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    t0 = dt.datetime(2025, 1, 1)

    def page(pid, slug, day, title):
        url = f"https://grimoire.example/magic/all-spells/{slug[0]}/{slug}/"
        html = f"<h1>{title}</h1><div class='article-content'><p>x</p></div>"
        return (pid, url, t0 + dt.timedelta(days=day), t0 + dt.timedelta(days=30), 200, "text/html", html)

    _write_files(spark, [[page(1, "fly", 1, "Fly")], [page(2, "web", 1, "Web")]], WIKI_PAGES, src, 0)
    jobs.spell_catalogue_stream(spark, _flat_source(src), out, max_files=1)
    states = sorted(os.listdir(os.path.join(out, "state")))
    assert states == ["upto=1"]
    _write_files(spark, [[page(3, "fly", 2, "Fly Again")]], WIKI_PAGES, src, 2)
    got = jobs.spell_catalogue_stream(spark, _flat_source(src), out, max_files=1)
    assert sorted(r["title"] for r in got.collect()) == ["Fly Again", "Web"]
    # Nothing new: the same catalogue comes back from the last state.
    again = jobs.compact_catalogue(spark, out)
    assert sorted(r["title"] for r in again.collect()) == ["Fly Again", "Web"]

"""Versions of spell records over time, and the counts of the pages' own link graph."""

import datetime as dt
import os

from lorekeep.operators import pages as P
from lorekeep.plans import site, spells
from lorekeep.sources.pages import is_successful
from lorekeep.tables import WIKI_PAGES, load

HOST = "https://grimoire.example"
URL = f"{HOST}/magic/all-spells/f/fly/"
START = dt.datetime(2025, 1, 1)


def _fetch(page_id, day, title, status=200, url=URL, body="<p>x</p>"):
    html = f"{'' if title is None else f'<h1>{title}</h1>'}<div class='article-content'>{body}</div>"
    return (page_id, url, START + dt.timedelta(days=day), START, status, "text/html", html if status == 200 else None)


def test_versions_end_at_changes_and_rejected_pages_and_may_return(spark):
    fetches = [
        _fetch(9, 9, "Fly"),  # the first record comes back
        _fetch(1, 1, "Fly"),
        _fetch(2, 2, "Fly"),
        _fetch(3, 3, None, status=503),  # a failed fetch changes nothing
        _fetch(4, 4, "Soar"),
        _fetch(5, 4, "Glide"),  # fetched at the same moment
        _fetch(6, 6, None),  # no heading: no record
        _fetch(7, 7, None),
        _fetch(8, 8, "Web", url=f"{HOST}/magic/spells/"),  # not a spell page
    ]
    got = P.spell_history(spark.createDataFrame(fetches, WIKI_PAGES)).orderBy("version").collect()
    day = lambda n: START + dt.timedelta(days=n)
    assert [(r.version, r.page_id, r.valid_from, r.valid_to, r.title) for r in got] == [
        (1, 1, day(1), day(4), "Fly"),
        (2, 4, day(4), day(4), "Soar"),
        (3, 5, day(4), day(6), "Glide"),
        (4, 9, day(9), None, "Fly"),
    ]


def test_history_equals_single_page_records_in_order(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    pages = load(spark, tables, "wiki_pages")
    # With the fetch id in its url, every fetch is a page of its own.
    alone = pages.filter(P.is_spell_page()).selectExpr(
        "page_id", "regexp_replace(url, '/$', concat('-', page_id, '/')) AS url", "fetched_at", "ingested_at",
        "http_status", "content_type", "html",
    )
    records = {int(r.url.rstrip("/").rsplit("-", 1)[1]): tuple(r)[1:] for r in P.build_spells(alone).collect()}
    ok = pages.filter(is_successful(pages) & P.is_spell_page()).select("url", "fetched_at", "page_id").collect()
    want, last = [], {}
    for url, at, page_id in sorted(map(tuple, ok)):
        record, run = records.get(page_id), last.get(url)
        if run is not None and run["record"] == record:
            continue
        if run is not None:
            run["to"] = at
        number = 0 if run is None else run["version"]
        last[url] = {"url": url, "version": number + (record is not None), "page": page_id, "from": at, "to": None, "record": record}
        want.append(last[url])
    want = [(*list(v.values())[:5], *v["record"]) for v in want if v["record"] is not None]
    history = spells.spell_history(spark, tables)
    assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == want
    current = history.filter("valid_to IS NULL").drop("version", "page_id", "valid_from", "valid_to")
    by_url = lambda df: sorted(df.collect(), key=lambda r: r.url)
    assert by_url(current) == by_url(spells.build_spells(spark, tables))


def test_link_graph_summary_counts_anchors_and_nodes(spark, scratch):
    a, b, c = (f"{HOST}/{n}/" for n in "abc")
    links = {
        a: f"<a href='/b/'>1</a><a href='{b}#x'>2</a><a href='/a/'>3</a><a>4</a><a href='/gone/'>5</a>",
        b: "<a href='/c/'>6</a>",
        c: "",
    }
    rows = [_fetch(i, 1, "T", url=u, body=f"<p>{links[u]}</p>") for i, u in enumerate(links)]
    for name, kept in (("some", rows), ("none", [])):
        spark.createDataFrame(kept, WIKI_PAGES).write.parquet(os.path.join(scratch, name, "wiki_pages.parquet"))
    got = site.crawl_link_graph_summary(spark, os.path.join(scratch, "some")).first().asDict()
    assert got == {
        "n_lines": 6, "n_malformed": 2, "n_edges_raw": 4, "n_edges": 3, "n_sources": 2, "n_sinks": 1,
        "n_self_loops": 1, "n_unlinked_sources": 0,
    }
    assert set(site.crawl_link_graph_summary(spark, os.path.join(scratch, "none")).first()) == {0}

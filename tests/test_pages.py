"""Page scan and the extraction jobs on small made-up pages."""

import datetime as dt
import tracemalloc

import pytest
from pyspark.sql import functions as F

from lorekeep.functions.page_scan import scan_html
from lorekeep.functions.text import slug_name, title_runs
from lorekeep.functions.urls import resolve
from lorekeep.operators import pages as P
from lorekeep.operators.crawl import expand_subpages
from lorekeep.tables import WIKI_PAGES

HOST = "https://grimoire.example"


def test_direct_paragraphs_and_unclosed_p():
    html = (
        "<html><body><h1>Bolt &amp; Co</h1><div class='article-content'>"
        "<p>one<br/>two<p>CASTING<p>three<br />four</div>"
        "<script>var t='</p><p>';</script></body></html>"
    )
    s = scan_html(html)
    assert s["title"] == "Bolt &amp; Co"
    assert s["blocks"] == ["one<br>two", "CASTING", "three<br>four"]


def test_nested_layout_fallback():
    html = (
        '<h1>T</h1><div class="article-content"><div class="page-center"><div class="s">'
        "<p>a</p><p>b</p></div></div><div class=\"notes\"><p>c</p></div></div>"
    )
    assert scan_html(html)["blocks"] == ["a", "b", "c"]


def test_stub_page_has_no_blocks():
    assert scan_html('<h1>T</h1><div class="article-content"><div class="stub">x</div></div>')["blocks"] == []


def test_child_links_positions():
    html = (
        '<div class="ogn-childpages"><ul><li><a href="/a/">A</a> <a href="/a/#n">n</a></li>'
        "<li>no anchor</li><li><a>bare</a></li><li><a href=\"https://x.example/b?q=1&amp;r=2\">B</a></li></ul></div>"
    )
    assert scan_html(html)["child_links"] == [
        {"pos": 0, "href": "/a/"}, {"pos": 2, "href": None}, {"pos": 3, "href": "https://x.example/b?q=1&r=2"}
    ]


def test_nested_items_share_their_first_anchor():
    html = '<div class="ogn-childpages"><ul><li>one<ul><li>none</li><li><a href="/in/">in</a></li></ul><a href="/out/">out</a></li></ul></div>'
    assert scan_html(html)["child_links"] == [{"pos": 0, "href": "/in/"}, {"pos": 2, "href": "/in/"}]


def test_a_long_listing_takes_a_few_times_its_own_size():
    html = "<h1>Made up</h1><ul>" + '<li><a href="/bestiary/monster-listings/made-up/imp/">imp of the made-up listing</a></li>' * 20_000 + "</ul>"
    tracemalloc.start()
    try:
        assert len(scan_html(html)["anchors"]) == 20_000
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 6 * len(html)


def test_hub_and_anchor_classes():
    html = (
        "<p><b>Subpages</b></p><ul><li class=\"page new parent\"><a href=\"/x/\">x</a></li>"
        '<li class="page new"><a href="/y/">y</a></li></ul>'
        '<a class="spell" href="/s/fly">f</a><a class="spell spell-link" href="/s/web">w</a><a class="spell">n</a>'
    )
    s = scan_html(html)
    assert s["is_hub"]
    assert [a["href"] for a in s["anchors"] if a["hub_link"]] == ["/x/"]
    assert [a["href"] for a in s["anchors"] if a["cls"] == "spell"] == ["/s/fly", None]


def test_creature_name_sources():
    assert scan_html('<p class="title">  Wyrm &amp; Kin <span class="level">CR 2</span></p>')["title_text"] == "  Wyrm & Kin "
    assert scan_html('<div>\n Imp <span class="level">CR 1</span></div>')["level_text"] == "\n Imp "
    s = scan_html('<p class="title"><span class="level">CR 1</span></p>')
    assert s["title_text"] is None and s["level_text"] is None


@pytest.mark.parametrize(
    "href, want",
    [("/s/magic-missile", "Magic Missile"), ("/s/magic-missile/", ""), ("/s/cure#toc-mass", "Cure#Toc Mass"),
     ("/s/bull's-2nd", "Bull'S 2Nd"), ("/s/éclair-noir", "Éclair Noir")],
)
def test_spell_slugs(spark, href, want):
    df = spark.createDataFrame([(href,)], "h string")
    assert df.select(slug_name(F.col("h"))).first()[0] == want


def test_title_runs_not_initcap(spark):
    df = spark.createDataFrame([("bULL's 2nd",)], "h string")
    assert df.select(title_runs(F.col("h"))).first()[0] == "Bull'S 2Nd"


@pytest.mark.parametrize(
    "href, want",
    [
        ("/x/y/", f"{HOST}/x/y/"),
        ("https://other.example/z", "https://other.example/z"),
        ("//cdn.example/a", "https://cdn.example/a"),
        ("#top", f"{HOST}/a/b/?p=1#top"),
        ("?p=2", f"{HOST}/a/b/?p=2"),
        ("c/d", f"{HOST}/a/b/c/d"),
        ("", f"{HOST}/a/b/?p=1"),
    ],
)
def test_resolve(spark, href, want):
    df = spark.createDataFrame([(href, f"{HOST}/a/b/?p=1#frag")], "h string, base string")
    assert df.select(resolve(F.col("h"), F.col("base"))).first()[0] == want


def _pages(spark, rows):
    t0 = dt.datetime(2025, 1, 1)
    data = [
        (i, url, t0 + dt.timedelta(days=day), t0 + dt.timedelta(days=day + 1), status, "text/html", html)
        for i, (url, day, status, html) in enumerate(rows)
    ]
    return spark.createDataFrame(data, WIKI_PAGES)


def test_current_page_is_newest_success(spark):
    rows = [
        (f"{HOST}/p/", 1, 200, "<h1>old</h1><div class='article-content'><p>x</p></div>"),
        (f"{HOST}/p/", 3, 200, "<h1>new</h1><div class='article-content'><p>y</p></div>"),
        (f"{HOST}/p/", 5, 503, None),
        (f"{HOST}/q/", 2, 404, ""),
    ]
    blocks = P.extract_page_blocks(P.scanned_pages(_pages(spark, rows)))
    assert [(r["url"], r["title"]) for r in blocks.collect()] == [(f"{HOST}/p/", "new")]


def test_listing_links_filter(spark):
    hrefs = [
        "/monster-listings/undead/lich/",
        "/monster-listings/undead/",
        "/monster-listings/magical-beasts/owl/",
        "/monster-listings/templates/ghost/",
        "/monster-listings/undead/bone-horror/",
    ]
    html = "".join(f'<a href="{h}">x</a>' for h in hrefs) + "<a>no href</a>"
    got = P.extract_listing_links(P.scanned_pages(_pages(spark, [(f"{HOST}/l/", 1, 200, html)])))
    assert [(r["pos"], r["href"]) for r in got.orderBy("pos").collect()] == [(0, hrefs[0]), (4, hrefs[4])]


def test_hub_cycle_ends_at_least_depth(spark, scratch):
    hub = '<p><b>Subpages</b></p><ul>{}</ul>'
    li = '<li class="page new parent"><a href="{}">x</a></li>'
    h1, h2, c1, c2 = (f"{HOST}/b/{n}/" for n in ("h1", "h2", "c1", "c2"))
    rows = [
        (h1, 1, 200, hub.format(li.format(h2) + li.format(c1) + li.format(f"{HOST}/dead/"))),
        (h2, 1, 200, hub.format(li.format(h1) + li.format(c2) + li.format(c1))),
        (c1, 1, 200, "<p>c1</p>"),
        (c2, 1, 200, "<p>c2</p>"),
    ]
    scanned = P.scanned_pages(_pages(spark, rows))
    pages = scanned.select(
        "url",
        F.col("scan.is_hub").alias("is_hub"),
        F.transform(F.filter("scan.anchors", lambda a: a["hub_link"]), lambda a: a["href"]).alias("hub_links"),
    )
    seeds = spark.createDataFrame([(h1,), (c2,)], "url string")
    got = {r["url"]: r["depth"] for r in expand_subpages(spark, seeds, pages, scratch).collect()}
    again = {r["url"]: r["depth"] for r in expand_subpages(spark, seeds, pages, scratch).collect()}
    assert again == got  # a reused folder hides nothing
    assert got == {c1: 1, c2: 0}


def test_upsert_rerun_is_idempotent(spark, data_dir, scratch):
    import os

    from lorekeep.plans import spells

    tables = os.path.join(data_dir, "sf0.001")
    first = spells.spell_catalogue_upsert(spark, tables, out=scratch)
    second = spells.spell_catalogue_upsert(spark, tables, out=scratch)
    a = sorted(map(str, first.collect()))
    assert a == sorted(map(str, second.collect()))
    origins = {r["origin"] for r in first.collect()}
    assert origins <= {"page", "collection"} and "page" in origins
    assert first.select("url").distinct().count() == first.count()


def test_whole_pages_are_neither_sorted_nor_shuffled(spark):
    pages = _pages(spark, [(f"{HOST}/l/", 1, 200, "<h1>x</h1>")])
    plan = P.scanned_pages(pages, "title")._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line or "Sort" in line]
    assert moved and not any("html" in line for line in moved)

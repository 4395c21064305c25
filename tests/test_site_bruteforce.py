"""Site and bestiary jobs against plain-Python loops over the same stored pages."""

import os
import re
from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq
import pytest

from lorekeep.functions.page_scan import scan_html
from lorekeep.plans import bestiary, site, spells


def _current(tables):
    t = pq.read_table(os.path.join(tables, "wiki_pages.parquet")).to_pylist()
    best = {}
    for r in t:
        if r["http_status"] == 200 and r["html"]:
            k = (r["fetched_at"], r["page_id"])
            if r["url"] not in best or k > best[r["url"]][0]:
                best[r["url"]] = (k, r)
    return {u: v[1] for u, v in best.items()}, t


def _title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), s)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pages(request, data_dir):
    tables = os.path.join(data_dir, request.param)
    cur, allrows = _current(tables)
    scans = {u: scan_html(r["html"]) for u, r in cur.items()}
    return tables, cur, allrows, scans


def test_crawl_link_edges(spark, pages):
    tables, cur, _, scans = pages
    want = set()
    for u, s in scans.items():
        for a in s["anchors"]:
            if a["href"] is None:
                continue
            dst = urljoin(u, a["href"].strip()).split("#", 1)[0]
            if dst in cur:
                want.add((u, dst))
    got = {tuple(r) for r in site.crawl_link_edges(spark, tables).collect()}
    assert got == want


def test_dead_links(spark, pages):
    tables, cur, allrows, scans = pages
    seen = {r["url"] for r in allrows}
    want = {}
    for u, s in scans.items():
        base = urlsplit(u)
        for a in s["anchors"]:
            if a["href"] is None:
                continue
            dst = urljoin(u, a["href"].strip()).split("#", 1)[0]
            d = urlsplit(dst)
            if (d.scheme, d.netloc) == (base.scheme, base.netloc) and dst not in cur:
                want[(u, dst)] = want.get((u, dst), 0) + 1
    got = {(r["src"], r["dst"]): (r["n_anchors"], r["reason"]) for r in site.dead_links(spark, tables).collect()}
    assert got == {k: (n, "failed" if k[1] in seen else "missing") for k, n in want.items()}


def test_build_creatures(spark, pages, scratch):
    tables, cur, _, scans = pages
    listing = [u for u in cur if urlsplit(u).path == "/bestiary/monster-listings/"]
    frontier = set()
    for u in listing:
        for a in scans[u]["anchors"]:
            h = a["href"]
            if h is not None and re.search(r"monster-listings/[a-z]+/[a-z]+", h) and "templates/" not in h:
                frontier.add(h)
    depth, visited, reached = 0, set(), {}
    frontier = {u for u in frontier if u in cur}
    while frontier:
        visited |= frontier
        nxt = set()
        for u in frontier:
            s = scans[u]
            if s["is_hub"]:
                nxt |= {a["href"] for a in s["anchors"] if a["hub_link"] and a["href"] is not None}
            else:
                reached[u] = depth
        frontier = {u for u in nxt if u in cur and u not in visited}
        depth += 1
    got = {r["url"]: r["depth"] for r in bestiary.expand_subpages(spark, tables, out=scratch + "/e").collect()}
    assert got == reached and got

    def name(u, s):
        for t in (s["title_text"], s["level_text"]):
            if t is not None:
                return t.strip()
        slug = (u[:-1] if u.endswith("/") else u).rsplit("/", 1)[-1]
        return _title(slug.replace("-", " "))

    want = {
        u: (name(u, scans[u]), [_title((a["href"] or "").rsplit("/", 1)[-1].replace("-", " "))
                                for a in scans[u]["anchors"] if a["cls"] == "spell"])
        for u in reached
    }
    got = {r["link"]: (r["name"], list(r["spells"])) for r in bestiary.build_creatures(spark, tables, out=scratch + "/b").collect()}
    assert got == want


def test_index_links_and_spell_catalogue(spark, pages, scratch):
    tables, cur, _, scans = pages
    want = set()
    for u, s in scans.items():
        for c in s["child_links"]:
            want.add((u, c["pos"], "" if c["href"] is None else urljoin(u, c["href"].strip())))
    got = {tuple(r) for r in spells.extract_index_links(spark, tables).collect()}
    assert got == want
    listed = {h for _, _, h in want} & set(cur)
    accepted = {u for u in listed if scans[u]["title"] is not None and scans[u]["blocks"]}
    cat = {r["url"] for r in spells.spell_catalogue_build(spark, tables, out=scratch + "/c").collect()}
    assert cat == accepted

"""Chains of spells that function like others, against plain step-by-step walks."""

import random
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from lorekeep.operators.chains import follow_chains
from lorekeep.operators.fields import extract_description
from lorekeep.operators.pages import extract_page_blocks, scanned_pages
from lorekeep.plans.rulebook import model_href, spell_reference_rank, spell_rules_base
from lorekeep.tables import load


def _walk(steps, node):
    seen, depth = set(), 0
    while node in steps and steps[node] is not None:
        if node in seen:
            return "cycle", None, None
        seen.add(node)
        node, depth = steps[node], depth + 1
    return ("base", node, depth) if node in steps else ("missing", None, None)


def test_chains_are_followed_to_their_end(spark):
    rng = random.Random(9)
    steps = {f"c{i}": f"c{i + 1}" for i in range(2500)} | {"c2500": None, "self": "self", "dead": "gone"}
    steps |= {f"r{i}": f"r{(i + 1) % 7}" for i in range(7)} | {"into": "r3", "later": "into"}
    steps |= {f"x{i}": rng.choice([None, "gone", *(f"x{rng.randrange(200)}" for _ in range(9))]) for i in range(200)}
    got = follow_chains(spark.createDataFrame(list(steps.items()), "node string, next string")).collect()
    assert {r.node: (r.outcome, r["last"], r.depth) for r in got} == {n: _walk(steps, n) for n in steps}
    assert follow_chains(spark.createDataFrame([], "node string, next string")).count() == 0


@pytest.mark.parametrize(
    "blocks, href",
    [
        (["This spell Functions LIKE\n<a class='x' href='../b/?q=1&amp;r=2#top'>b</a>."], "../b/?q=1&r=2#top"),
        (["functions like a ward, see <a href='/x/'>x</a>", 'functions like <a HREF="/y/">y</a>'], "/y/"),
        (["functions like <a name=here>this</a> or functions like <a href=/z/>z</a>"], "/z/"),
        (["<a href='/w/'>w</a> functions like it", "functions like <b><a href='/v/'>v</a></b>"], None),
        ([], None),
    ],
)
def test_the_model_is_the_link_right_after_the_words(spark, blocks, href):
    row = spark.createDataFrame([(blocks,)], "d array<string>").select(model_href(F.col("d"))).first()
    assert row[0] == href


def test_every_rulebook_spell_has_one_outcome(spark, data_dir):
    rows = spell_rules_base(spark, f"{data_dir}/sf0.01").collect()
    assert len({r.url for r in rows}) == len(rows) > 0
    assert {r.outcome for r in rows} == {"base", "missing", "cycle"}
    bases = {r.url for r in rows if r.depth == 0}
    assert {r.base_url for r in rows if r.outcome == "base"} == bases


class _Hrefs(HTMLParser):
    def __init__(self, text):
        super().__init__()
        self.found = []
        self.feed(text)

    def handle_starttag(self, tag, attrs):
        self.found += [dict(attrs)["href"] or ""] if tag == "a" and "href" in dict(attrs) else []


def test_spells_are_ranked_over_the_links_in_their_descriptions(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    pages = load(spark, tables, "rulebook_pages")
    described = extract_description(extract_page_blocks(scanned_pages(pages, "title", "blocks"))).select("url", "description").collect()
    urls = {r.url for r in described}
    links = {(r.url, urldefrag(urljoin(r.url, h)).url) for r in described for block in r.description or [] for h in _Hrefs(block).found}
    links = {(src, dst) for src, dst in links if dst in urls}
    degree = Counter(src for src, _ in links)
    rank = dict.fromkeys(degree, 1.0)
    for _ in range(20):
        sent = Counter()
        for src, dst in links:
            sent[dst] += rank[src] / degree[src]
        rank = {v: 0.15 + 0.85 * sent[v] for v in rank}
    citing = Counter(dst for _, dst in links)
    got = {r.url: (r["rank"], r.n_citing) for r in spell_reference_rank(spark, tables).collect()}
    assert got == {u: (pytest.approx(rank[u]) if u in rank else None, citing[u]) for u in urls} and links

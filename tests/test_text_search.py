"""Search by words in spell descriptions, against scores worked out in plain Python."""

import html
import math
import re
from collections import Counter

import pytest
import regex

from lorekeep.operators.search import search_text
from lorekeep.plans import spells as jobs


def _words(text):
    return [w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", text)]


def _ranked(spells, searches, k=10):
    texts = [[w for p in d or [] for w in _words(html.unescape(re.sub("<[^>]*>", "", p)))] for _, _, d in spells]
    mean = sum(map(len, texts)) / max(len(texts), 1) or 1
    counts = [Counter(t) for t in texts]
    out = []
    for search in searches:
        found = []
        for (url, title, _), text, tf in zip(spells, texts, counts):
            score = 0
            for w in dict.fromkeys(_words(search)):
                df = sum(w in c for c in counts)
                score += math.log(1 + (len(spells) - df + 0.5) / (df + 0.5)) * 2.2 * tf[w] / (tf[w] + 1.2 * (0.25 + 0.75 * len(text) / mean))
            if any(w in tf for w in _words(search)):
                found.append((-round(score, 6), url, title))
        out += [(search, i, url, title, pytest.approx(-s, abs=2e-6)) for i, (s, url, title) in enumerate(sorted(found)[:k], 1)]
    return out


def test_odd_descriptions_and_searches(spark):
    # Made-up spells: entities, words across tags, no description, equal ones.
    rows = [
        ("u1", "a", ["A <b>sil</b>ent flame&eacute;", "ward ward"]), ("u2", "b", None), ("u3", "c", []), ("u4", None, ["Silent night"]),
        ("u0", "d", ["Silent night"]), ("u5", "e", ["<i>flam", "e</i>"]), ("u6", "f", ["FLAMEÉ 5 wards &amp; 5"]),
    ]
    searches = ["silent silent Night", "flameé", "5", "nothing here", "", " ?! "]
    found = search_text(spark.createDataFrame(rows, "url string, title string, description array<string>"), searches, 2).collect()
    want = _ranked(rows, searches, 2)
    assert sorted(map(tuple, found), key=lambda r: (searches.index(r[0]), r[1])) == want
    assert [r[2] for r in want] == ["u0", "u4", "u6", "u1", "u6"]
    assert search_text(spark.createDataFrame([], "url string, title string, description array<string>"), ["a"]).count() == 0
    assert search_text(spark.createDataFrame(rows, "url string, title string, description array<string>"), [" ?! "]).count() == 0


def test_stored_spells_are_found_by_their_descriptions(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    spells = [tuple(r) for r in jobs.build_spells(spark, tables).select("url", "title", "description").collect()]
    found = sorted(map(tuple, jobs.spell_text_search(spark, tables).collect()), key=lambda r: (jobs.SEARCHES.index(r[0]), r[1]))
    assert found == _ranked(spells, jobs.SEARCHES) and found

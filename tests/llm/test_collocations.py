"""Collocations against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from lorekeep.llm.collocations import collocations
from lorekeep.llm.phrase_trie import PhraseTrie


def _pieces(text):
    plain = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [w for p in re.split("[.,;:!?\x0a-\x0d]", plain) if (w := re.findall("[^\x20\x09]+", p))]


def _expected(rows, most):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for words in _pieces(text):
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= 10}
        scored = []
        for p, a in frequent.items():
            if any(100 * n >= 50 * a and len(q) > len(p) and p in (q[:2], q[1:]) for q, n in frequent.items()):
                continue
            cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-cut[0], -a, " ".join(p).encode(), f[p[: cut[1]]], f[p[cut[1] :]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    words = ["the", "The", "of", "état", "É", "a b", "x|y", "new york", "new york city", "in spite of", "z"]
    text = lambda n: "".join(rng.choice(words) + rng.choice("    \t. \n,") for _ in range(n))
    out = [(rng.choice(["en", "fr", None]), text(rng.randint(0, 120))) for _ in range(120)]
    return out + [("de", None), ("de", ""), (None, "?!"), ("x", "again and again " * 30), ("en", out[0][1]), ("en", out[0][1])]


@pytest.mark.parametrize("most", [5, 2000])
def test_collocations_match_plain_counts(spark, rows, most):
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, n int").repartition(4)
    assert sorted(map(tuple, collocations(docs, most).collect())) == _expected(rows, most)
    assert collocations(docs.limit(0)).count() == 0


def test_a_full_trie_spills_whole_subtrees():
    rng = random.Random(2)
    pieces = [[b"%d" % min(rng.randrange(60), rng.randrange(60)) for _ in range(rng.randint(1, 900))] for _ in range(60)]
    trie, runs = PhraseTrie(most_entries=3000, burst=50, step=100), []
    for piece in pieces:
        runs += trie.add(pa.array([*piece, b"."], pa.large_binary()))
    assert runs
    got = Counter()
    for run in [*runs, *trie.rest()]:
        keys = list(zip(run["pair"].to_pylist(), run["third"].to_pylist()))
        assert len(set(keys)) == len(keys)
        got.update(dict(zip(keys, run["n"].to_pylist())))
    want = Counter()
    for piece in pieces:
        text = [w.decode() for w in piece]
        want.update((w, "") for w in text)
        want.update(zip(map(" ".join, zip(text, text[1:])), [*text[2:], ""]))
    assert got == want

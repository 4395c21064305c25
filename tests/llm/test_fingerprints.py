"""Fingerprints and their estimates against exact shingle sets, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from lorekeep.llm.fingerprints import LEAST_KEPT, containment, likeness, merged, with_fingerprint


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    text = lambda n: " ".join("word%d" % rng.randrange(3000) for _ in range(n))
    long = text(20_000)
    part = " ".join(long.split()[5000:7000])
    return {
        "long": long, "part": part, "half": part[: len(part) // 2] + " " + text(1000), "other": text(2000),
        "short": "one two three four five six seven", "shorter": "One two three four five six", "tiny": "one  two",
        "none": None, "empty": "", "blank": " \n\t", "again": long,
    }


@pytest.fixture(scope="module")
def pairs(spark, texts):
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    marked = with_fingerprint(rows).drop("text")
    a, b = (marked.toDF(f"{x}_name", x) for x in "ab")
    columns = likeness("a", "b").alias("likeness"), containment("a", "b").alias("containment"), merged("a", "b").alias("merged")
    return {(r.a_name, r.b_name): r for r in a.crossJoin(b).select("*", *columns).collect()}


def test_estimates_are_near_the_exact_shares(pairs, texts):
    for (a, b), r in pairs.items():
        own, other = _shingles(texts[a]), _shingles(texts[b])
        if not own | other:
            assert r.likeness == 1.0 and r.containment is None
            continue
        exact = len(own & other) / len(own | other)
        assert abs(r.likeness - exact) <= (1e-9 if len(own | other) <= LEAST_KEPT else 0.08), (a, b)
        if own and r.containment is not None:
            assert abs(r.containment - len(own & other) / len(own)) <= 0.08, (a, b)
    assert pairs["part", "long"].containment == 1.0


def test_equal_texts_and_sizes(pairs):
    assert pairs["long", "again"].a == pairs["long", "again"].b
    assert pairs["none", "blank"].a == pairs["none", "blank"].b == ""
    # One in eight of 19,996 shingles, eight digits each.
    assert abs(len(pairs["long", "long"].a) / 8 - 19_996 / 8) < 250


def test_fingerprints_merge_without_the_texts(spark, pairs):
    # Two texts joined by words of their own have the shingles of both and a few more.
    for a, b in (("part", "other"), ("short", "tiny"), ("tiny", "long")):
        own, other, joint = (pairs[a, b][k] for k in ("a", "b", "merged"))
        split = lambda x: {x[i : i + 8] for i in range(0, len(x), 8)}
        least = sorted(split(own) | split(other))
        assert joint == "".join(h for i, h in enumerate(least) if h < "20000000" or i < LEAST_KEPT)


def test_other_columns_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b", "kept", 5), (1, "a b", "kept", 5), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, hashes int")
    out = with_fingerprint(docs)
    assert out.columns == [*docs.columns, "fingerprint"]
    assert sorted(map(str, out.drop("fingerprint").collect())) == sorted(map(str, docs.collect()))
    assert with_fingerprint(docs.where(F.lit(False))).count() == 0

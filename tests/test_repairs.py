"""Edge cases of URL resolution, exported documents and rank jobs."""

import pytest
from pyspark.sql import functions as F

from lorekeep.functions.urls import resolve
from lorekeep.operators import graph


@pytest.mark.parametrize(
    "href, expected",
    [
        ("../x/", "https://h.example/a/x/"), ("./x", "https://h.example/a/b/x"), ("../../../x?q=../1", "https://h.example/x?q=../1"),
        ("/m/./n/../o#f", "https://h.example/m/o#f"), ("..", "https://h.example/a/"), ("a..b", "https://h.example/a/b/a..b"),
        ("https://o.example/a/../b", "https://o.example/b"),
    ],
)
def test_dot_segments_are_collapsed(spark, href, expected):
    row = spark.createDataFrame([(href, "https://h.example/a/b/c")], "h string, b string")
    assert row.select(resolve(F.col("h"), F.col("b"))).first()[0] == expected


def test_ranking_leaves_nothing_cached(spark, scratch):
    pairs = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c")], "src string, dst string")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert graph.pagerank(spark, pairs, rounds=3, folder=scratch + "/r").count() == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before

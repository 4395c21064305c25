"""Global positions against a brute-force sort."""

import random

from pyspark.sql import functions as F

from lorekeep.operators.order import top_k, with_position


def test_with_position_matches_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(f"n{i}", float(rnd.choice([0.15, 0.15, 1.0, rnd.random()]))) for i in range(700)]
    df = spark.createDataFrame(rows, "node string, rank double")
    out = with_position(df.repartition(5), [F.desc("rank"), F.asc("node")])
    assert out.columns == ["node", "rank", "position"]
    got = {r["node"]: r["position"] for r in out.collect()}
    want = {n: i + 1 for i, (n, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
    assert with_position(df.limit(0), [F.asc("node")]).count() == 0


def test_top_k(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 3.0), ("d", 2.0)], "node string, rank double")
    got = [tuple(r) for r in top_k(df, [F.desc("rank"), F.asc("node")], 3).orderBy("position").collect()]
    assert got == [("b", 3.0, 1), ("c", 3.0, 2), ("d", 2.0, 3)]

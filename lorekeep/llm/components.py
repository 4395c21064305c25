"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.session import run_folder
from lorekeep.sources.store import write_table


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One half round: every node hands its neighbours on to the least node it knows.

    With ``larger``, the neighbours above the node; else the node and its
    neighbours below it.  Least nodes are found by a map-side combined
    aggregate, and the neighbours of a node of very many are joined, not
    gathered, so its rows can be split over tasks.
    """
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).withColumnRenamed("a", "node")
    joined = both.join(least, F.col("a") == F.col("node"))
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    handed = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return handed.union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the least node it can reach.

    Rounds turn each component into a star around its least node; their number
    grows with the logarithm of its size.  Each round is written to the run's
    shared folder, which cuts lineage and survives lost executors.  Loops and
    repeated edges don't matter; an empty table has no components.
    """
    spark = edges.sparkSession
    known = write_table(edges.where("a != b").select("a", "b").distinct(), run_folder(spark, "components"))
    mark = None
    while True:
        known = write_table(_stars(_stars(known, True), False), run_folder(spark, "components"))
        now = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
    return known.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        known.select(F.col("b"), F.col("b")).distinct()
    )

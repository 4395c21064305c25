"""Shortest ways through the link graph, counted in clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.operators.chains import BASE, follow_chains
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table


def click_depths(edges: DataFrame, start: str) -> DataFrame:
    """``(node, depth)``: the least number of links from ``start`` to each node of ``edges`` (src, dst).

    Null where no path leads.  Every way to a page with a single incoming link
    passes the page it comes from, so such a page's depth follows from that
    one's, and so on up to a *junction*: a page with several incoming links, or
    the start.  Those chains are followed by pointer doubling and become
    shortcuts between junctions, which are then searched outward from the
    start.  So a chain of thousands of pages costs a dozen rounds, not one
    round a click.
    """
    folder = run_folder(edges.sparkSession, "click-depth")
    links = write_table(edges.select("src", "dst").distinct(), f"{folder}/links")
    into = links.where((F.col("src") != F.col("dst")) & (F.col("dst") != start)).groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("n"), F.min("src").alias("from")
    )
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    steps = nodes.join(into, "node", "left").select("node", F.when(F.col("n") == 1, F.col("from")).alias("next"))
    # Pages that only lead to each other in a circle can't be reached at all.
    placed = write_table(
        follow_chains(steps).select("node", F.col("last").alias("junction"), F.col("depth").alias("beyond")), f"{folder}/placed"
    )
    junctions = placed.where("node = junction").select(F.col("node").alias("dst"))
    shortcuts = write_table(
        links.join(junctions, "dst").join(placed.withColumnRenamed("node", "src"), "src").where("junction IS NOT NULL")
        .groupBy("junction", "dst").agg((F.min("beyond") + 1).alias("clicks")),
        f"{folder}/shortcuts",
    )
    found = write_table(nodes.where(F.col("node") == start).select("node", F.lit(0).alias("depth"), F.lit(0).alias("round")), f"{folder}/0")
    rounds = 0
    while not found.where(F.col("round") == rounds).isEmpty():
        rounds += 1
        reached = (
            found.where(F.col("round") == rounds - 1).withColumnRenamed("node", "junction").join(shortcuts, "junction")
            .groupBy(F.col("dst").alias("node")).agg(F.min(F.col("depth") + F.col("clicks")).alias("depth"))
            .withColumn("round", F.lit(rounds))
        )
        # The least depth counts; of equal ones the older, which has been followed already.
        best = F.min(F.struct("depth", "round"))
        found = write_table(found.union(reached).groupBy("node").agg(best.alias("b")).select("node", "b.*"), f"{folder}/{rounds}")
    return placed.join(found.select(F.col("node").alias("junction"), "depth"), "junction", "left").select(
        "node", (F.col("depth") + F.col("beyond")).cast("int").alias("depth")
    )

"""Breadth-first expansion of hub pages over stored pages.

A hub page (one with a ``<b>Subpages</b>`` heading) gives no record of its
own; its ``li class="page new parent"`` links join the next frontier.  Each
URL is visited once, at its least depth, so link cycles end.  Every level is
one join of the frontier's links with the page table and an anti-join with
the visited set, written to ``folder/depth=K`` before the next level starts;
the visited set is the levels of this walk read back.  Each walk writes to a
new folder of its own, so a reused ``folder`` never hides pages from it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def expand_subpages(spark: SparkSession, seeds: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """``(url, depth)`` of every reached non-hub page.

    ``seeds`` has one column ``url`` (depth 0).  ``pages`` is
    ``(url, is_hub, hub_links)`` for every stored page; a URL counts as reached
    only when it equals a stored page's URL exactly.  Every level drops the
    URLs already written, so the walk ends after at most one level per stored
    page, hub cycles included.
    """
    folder = os.path.join(folder, uuid.uuid4().hex)
    info = pages.select("url", "is_hub", "hub_links")
    frontier = seeds.select("url").distinct().join(info, "url")
    depth = 0
    while True:
        target = os.path.join(folder, f"depth={depth}")
        frontier.write.mode("overwrite").parquet(target)
        level = spark.read.parquet(target)
        if level.filter("is_hub").limit(1).count() == 0:
            break
        visited = spark.read.parquet(folder).select("url")
        nxt = (
            level.filter("is_hub")
            .select(F.explode("hub_links").alias("url"))
            .distinct()
            .join(visited, "url", "left_anti")
        )
        frontier = nxt.join(info, "url")
        depth += 1
    reached = spark.read.parquet(folder)
    return reached.filter(~F.col("is_hub")).select("url", F.col("depth").cast("int").alias("depth"))

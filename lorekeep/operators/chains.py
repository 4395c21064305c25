"""Following chains of rows that each name at most one next row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

BASE, MISSING, CYCLE = "base", "missing", "cycle"


def follow_chains(steps: DataFrame) -> DataFrame:
    """Where each node of ``steps`` (node, next) finally leads: ``(node, outcome, last, depth)``.

    ``base``: to ``last``, a node without a next one, in ``depth`` steps;
    ``missing``: to one that isn't a node; ``cycle``: to a node it passed
    before.  ``last`` and ``depth`` are null but for ``base``.  Nodes must be
    distinct and not null.

    Every round doubles the steps taken: a node jumps to where its target has
    got to.  So a chain of thousands of steps takes a dozen rounds, and only
    nodes still under way are joined.  A round in which none arrives leaves
    nothing but nodes that lead into a cycle.  Rounds are written to the run's
    shared folder, which cuts lineage.
    """
    folder = run_folder(steps.sparkSession, "chains")
    known = steps.select(F.col("node").alias("next"), F.lit(True).alias("known"))
    outcome = F.when(F.col("next").isNull(), BASE).when(F.col("known").isNull(), MISSING)
    state = write_table(
        steps.join(known, "next", "left").select(
            "node", outcome.alias("outcome"), F.coalesce("next", "node").alias("at"),
            F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("depth"),
        ),
        f"{folder}/0",
    )
    left, rounds = state.where("outcome IS NULL").count(), 0
    while left:
        before, rounds = left, rounds + 1
        ahead = state.toDF("at", "outcome", "further", "more")
        moved = state.where("outcome IS NULL").drop("outcome").join(ahead, "at").select(
            "node", "outcome", F.col("further").alias("at"), (F.col("depth") + F.col("more")).alias("depth")
        )
        state = write_table(state.where("outcome IS NOT NULL").union(moved), f"{folder}/{rounds}")
        left = state.where("outcome IS NULL").count()
        if left == before:
            break
    based = F.col("outcome") == BASE
    return state.select(
        "node", F.coalesce("outcome", F.lit(CYCLE)).alias("outcome"), F.when(based, F.col("at")).alias("last"),
        F.when(based, F.col("depth")).cast("int").alias("depth"),
    )

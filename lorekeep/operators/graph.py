"""Link graph operators: distinct edges, adjacency, degrees and PageRank.

The rank follows the damped rule of the wiki's link job: every source page
starts at 1.0 and each round sets ``r'(v) = (1 - d) + d * sum(r(u) / outdeg(u))``
over the distinct edges ``(u, v)``, for source pages ``v`` only.  Rank sent to
pages without out-links is lost and ranks are not divided by the node count.

Scale notes.  Pages are numbered once, so the rounds move numbers, not URLs.
The edge table never moves after it is prepared: it is hash partitioned by
``(src, salt)`` once and persisted, and each round only ships one small
message per source (its rank share) to the edges and the partially
aggregated contributions to their targets.  A source with a huge
out-degree (the sitemap links to a tenth of the site) is split into several
salt buckets, so no single task holds all of its edges.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lorekeep.session import run_folder
from lorekeep.sources import store

DAMPING = 0.85
ROUNDS = 20
# Edges per salt bucket of one source: sources with more out-links are split.
SALT_CHUNK = 50_000


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs (map-side deduplicated before the shuffle)."""
    return edges.select("src", "dst").distinct()


def build_adjacency(edges: DataFrame) -> DataFrame:
    """``(src, dsts, out_degree)``: sorted distinct targets of each source.

    ``collect_set`` deduplicates and groups in one shuffle.  One row holds all
    targets of a source, so very high out-degree sources make large rows; the
    pair form (:func:`distinct_edges`) is the scalable shape for further work.
    """
    return (
        edges.groupBy("src")
        .agg(F.sort_array(F.collect_set("dst")).alias("dsts"))
        .select("src", "dsts", F.size("dsts").cast("bigint").alias("out_degree"))
    )


def out_degrees(pairs: DataFrame) -> DataFrame:
    """``(node, outdeg)`` over distinct pairs; counting is combined map-side, so hot sources are cheap."""
    return pairs.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("outdeg"))


def rank_contributions(pairs: DataFrame) -> DataFrame:
    """``(src, dst, contribution)`` of the first round: ``1 / outdeg(src)`` on each distinct edge."""
    deg = out_degrees(pairs).withColumnRenamed("node", "src")
    return pairs.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("contribution"))


def node_degrees(pairs: DataFrame) -> DataFrame:
    """``(node, out_degree, in_degree, is_sink)`` for every node of the distinct edges."""
    outd = pairs.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("out_degree"))
    ind = pairs.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("in_degree"))
    return outd.join(ind, "node", "full_outer").select(
        "node",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.col("out_degree").isNull().alias("is_sink"),
    )


@contextmanager
def fixed_partitioning(spark: SparkSession):
    """Plan and run the enclosed actions without adaptive execution.

    The rank rounds rely on the persisted node and link tables keeping their
    hash partitioning, so that each round joins them without moving them;
    skew is already handled by salting and the partition count is fixed, so
    run-time re-planning has nothing to gain there and costs a re-plan per
    stage.
    """
    conf = spark.conf
    key = "spark.sql.adaptive.enabled"
    before = conf.get(key, None)
    conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)


class PageRank:
    """Prepared link graph for repeated damped PageRank rounds.

    ``prepare`` writes two static tables under ``folder`` and persists them in
    their partitioning, so that the rounds never shuffle them again:

    * ``nodes``: ``(id, node, outdeg, n_salt)`` for every source, partitioned by id;
    * ``links``: ``(src, salt, dst)`` for every distinct edge between sources,
      by their ids, partitioned by ``(src, salt)``.  Edges to other pages only
      count in ``outdeg``, as those pages have no rank.

    Ranks are written under ``folder`` as ``round=K`` every few rounds (every
    round when traced), so a run can be resumed from its last written round.
    A folder belongs to one set of edges: resumed runs keep its ids.
    """

    def __init__(self, spark: SparkSession, pairs: DataFrame, folder: str, damping: float = DAMPING,
                 partitions: int | None = None):
        self.spark = spark
        self.folder = folder
        self.damping = float(damping)
        self.partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._prepare(pairs)

    def _prepare(self, pairs: DataFrame) -> None:
        # The distinct pairs feed both tables: compute them once.
        pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
        deg = out_degrees(pairs)
        path = os.path.join(self.folder, "nodes")
        if not store.is_complete(self.spark, path):
            n_salt = F.greatest(F.lit(1), F.ceil(F.col("outdeg") / SALT_CHUNK)).cast("int").alias("n_salt")
            store.write_table(deg.select(F.monotonically_increasing_id().alias("id"), "node", "outdeg", n_salt), path)
        nodes = self.spark.read.parquet(path)
        # These joins are on the plain pages, so a page with very many links
        # would meet in one task: they run adaptively, which splits such a
        # partition, and are written before the fixed partitioning starts.
        sources = nodes.select(F.col("node").alias("src"), F.col("id").alias("src_id"), "n_salt")
        targets = nodes.select(F.col("node").alias("dst"), F.col("id").alias("dst_id"))
        salt = F.pmod(F.xxhash64("dst_id"), F.col("n_salt")).cast("int").alias("salt")
        salted = store.write_table(
            pairs.join(sources, "src").join(targets, "dst").select(F.col("src_id").alias("src"), salt, F.col("dst_id").alias("dst")),
            os.path.join(self.folder, "links"),
        )
        # A cached plan reports its hash partitioning (so later joins on the
        # same keys skip the shuffle) only when it was planned without
        # adaptive execution, which may otherwise re-partition it.
        with fixed_partitioning(self.spark):
            self.nodes = nodes.repartition(self.partitions, "id").persist(StorageLevel.MEMORY_AND_DISK)
            self.links = salted.repartition(self.partitions, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
        self.links.count()
        pairs.unpersist()

    def release(self) -> None:
        """Free the tables the rounds share; ranks already written stay readable."""
        self.links.unpersist()
        self.nodes.unpersist()

    def initial(self) -> DataFrame:
        """Round 0: every source at 1.0.  Rank rows carry ``outdeg`` and ``n_salt`` along."""
        return self.nodes.select("id", "node", F.lit(1.0).alias("rank"), "outdeg", "n_salt")

    def named(self, ranks: DataFrame) -> DataFrame:
        """``(node, rank)`` of ranks known by id; works after :meth:`release` too."""
        names = self.spark.read.parquet(os.path.join(self.folder, "nodes")).select("id", "node")
        return ranks.join(names, "id").select("node", "rank")

    def step(self, ranks: DataFrame) -> DataFrame:
        """One round: ranks of every source in, ranks of every source out."""
        share = ranks.select(
            F.col("id").alias("src"),
            F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt"),
            (F.col("rank") / F.col("outdeg")).alias("share"),
        )
        sums = share.join(self.links, ["src", "salt"]).groupBy(F.col("dst").alias("id")).agg(
            F.sum("share").alias("s")
        )
        d = self.damping
        return self.nodes.join(sums, "id", "left").select(
            "id", "node", (F.lit(1.0 - d) + F.lit(d) * F.coalesce("s", F.lit(0.0))).alias("rank"), "outdeg", "n_salt"
        )

    def round_path(self, k: int) -> str:
        return os.path.join(self.folder, f"round={k}")

    def last_completed(self, upto: int) -> int:
        for k in range(upto, 0, -1):
            if store.is_complete(self.spark, self.round_path(k)):
                return k
        return 0

    def run(self, rounds: int = ROUNDS, resume: bool = True, every: int = 5) -> DataFrame:
        """Run up to ``rounds`` rounds and return the last.

        Ranks are written (which cuts the lineage and marks a restart point)
        every ``every`` rounds and after the last; ``every=1`` keeps them all.
        """
        done = self.last_completed(rounds) if resume else 0
        ranks = self.initial() if done == 0 else self.read_round(done)
        with fixed_partitioning(self.spark):
            for k in range(done + 1, rounds + 1):
                ranks = self.step(ranks)
                if k % every == 0 or k == rounds:
                    ranks.write.mode("overwrite").parquet(self.round_path(k))
                    ranks = self.read_round(k)
        if rounds > 0:
            self.release()
        return ranks

    def read_round(self, k: int) -> DataFrame:
        return self.spark.read.parquet(self.round_path(k))

    def ranks(self, k: int) -> DataFrame:
        """``(node, rank)`` after round ``k`` (which must have been written)."""
        return self.read_round(k).select("node", "rank")

    def trace(self, rounds: int = ROUNDS) -> DataFrame:
        """``(round, node, rank)`` for every completed round 1..rounds."""
        out = None
        for k in range(1, rounds + 1):
            r = self.read_round(k).select(F.lit(k).alias("round"), "node", "rank")
            out = r if out is None else out.unionByName(r)
        return out


def pagerank(spark: SparkSession, pairs: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
             folder: str | None = None) -> DataFrame:
    """``(node, rank)`` after ``rounds`` damped rounds over the distinct ``(src, dst)`` pairs."""
    pr = PageRank(spark, pairs, folder or run_folder(spark, "pagerank"), damping)
    return pr.run(rounds).select("node", "rank")


def pagerank_trace(spark: SparkSession, pairs: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
                   folder: str | None = None) -> DataFrame:
    """``(round, node, rank)`` of every round, as the link job prints them."""
    pr = PageRank(spark, pairs, folder or run_folder(spark, "pagerank"), damping)
    pr.run(rounds, every=1)
    return pr.trace(rounds)


def approx_pagerank(spark: SparkSession, pairs: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
                    tolerance: float = 1e-4, folder: str | None = None) -> DataFrame:
    """The twenty-round rank by delta propagation, skipping changes that no longer matter.

    Ranks are ``r_k = r_{k-1} + delta_k`` with ``delta_k(v) = d * sum(delta_{k-1}(u) / outdeg(u))``.
    A source sends its change only while it exceeds ``tolerance`` times its
    current rank, so later rounds move only the part of the graph that is
    still settling.  Because ``r >= d * M r`` holds for every round, a dropped
    change of at most ``tolerance * r(u)`` perturbs every rank by at most the
    same fraction, so after ``rounds`` rounds each rank is within about
    ``rounds * tolerance`` (0.2% by default) of the exact value.
    """
    folder = folder or run_folder(spark, "approx_pagerank")
    pr = PageRank(spark, pairs, folder, damping)
    d = float(damping)
    first = pr.step(pr.initial())
    state = first.select("id", "rank", (F.col("rank") - F.lit(1.0)).alias("delta"), "outdeg", "n_salt")
    active_rule = F.abs("delta") > F.lit(tolerance) * F.col("rank")
    with fixed_partitioning(spark):
        for k in range(2, rounds + 1):
            active = state.filter(active_rule)
            share = active.select(
                F.col("id").alias("src"),
                F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt"),
                (F.col("delta") / F.col("outdeg")).alias("share"),
            )
            sums = share.join(pr.links, ["src", "salt"]).groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("s"))
            moved = F.lit(d) * F.coalesce("s", F.lit(0.0))
            state = state.join(sums, "id", "left").select(
                "id", (F.col("rank") + moved).alias("rank"), moved.alias("delta"), "outdeg", "n_salt"
            )
            # Each round reads the state twice (senders and receivers): write it so
            # the plan does not double with every round.  The sources still above
            # the tolerance are counted while writing, not by another job; a
            # retried task can only raise the count, and only zero is acted on.
            path = os.path.join(folder, f"delta={k}")
            seen = Observation()
            state.observe(seen, F.count(F.when(active_rule, 1)).alias("active")).write.mode("overwrite").parquet(path)
            state = spark.read.parquet(path)
            if seen.get["active"] == 0:
                break  # nothing left to send: later rounds would change no rank
    if rounds > 1:
        pr.release()
    return pr.named(state)

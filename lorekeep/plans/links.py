"""Link graph jobs over the ``edge_lines`` table.

Every job takes the Spark session and the folder holding the tables, and
returns a DataFrame; jobs that persist results write under ``out`` (a fresh
run folder below ``spark.checkpoint.dir`` when not given).
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.operators import graph as G
from lorekeep.operators.distance import click_depths
from lorekeep.operators.order import top_k, with_position
from lorekeep.session import run_folder
from lorekeep.sources.edges import edge_tokens, read_edge_files, split_edge_lines
from lorekeep.tables import load

HOME = "https://grimoire.example/"


def _edges(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return split_edge_lines(load(spark, tables, "edge_lines"))


def _pairs(spark: SparkSession, tables: str) -> DataFrame:
    return G.distinct_edges(_edges(spark, tables)[0])


def read_edge_list(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Well-formed edge lines as ``(file, line_no, src, dst)``; short lines are written to a quarantine table."""
    edges, bad = _edges(spark, tables)
    out = out or run_folder(spark, "read_edge_list")
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return edges


def distinct_edges(spark: SparkSession, tables: str) -> DataFrame:
    return _pairs(spark, tables)


def build_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    return G.build_adjacency(_edges(spark, tables)[0])


def rank_contributions(spark: SparkSession, tables: str) -> DataFrame:
    return G.rank_contributions(_pairs(spark, tables))


def pagerank_one_round(spark: SparkSession, tables: str) -> DataFrame:
    return G.pagerank(spark, _pairs(spark, tables), rounds=1)


def pagerank(spark: SparkSession, tables: str) -> DataFrame:
    return G.pagerank(spark, _pairs(spark, tables))


def pagerank_trace(spark: SparkSession, tables: str) -> DataFrame:
    return G.pagerank_trace(spark, _pairs(spark, tables)).select(F.col("round").cast("int"), "node", "rank")


def top_ranks(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    ranks = G.pagerank(spark, _pairs(spark, tables))
    return top_k(ranks, [F.desc("rank"), F.asc("node")], k).select(
        F.col("position").cast("int").alias("position"), "node", "rank"
    )


def approx_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    return G.approx_pagerank(spark, _pairs(spark, tables))


def node_degrees(spark: SparkSession, tables: str) -> DataFrame:
    return G.node_degrees(_pairs(spark, tables))


def link_graph_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row of edge list counts, from one pass over the lines and one over the distinct pairs."""
    lines = load(spark, tables, "edge_lines")
    edges, _ = split_edge_lines(lines)
    tok = lines.select(F.size(edge_tokens(F.col("line"))).alias("n"))
    first = tok.agg(F.count("*").alias("n_lines"), F.count(F.when(F.col("n") < 2, 1)).alias("n_malformed"))
    first = first.withColumn("n_edges_raw", F.col("n_lines") - F.col("n_malformed"))
    deg = G.node_degrees(G.distinct_edges(edges))
    second = deg.agg(
        F.sum("out_degree").alias("n_edges"),
        F.count(F.when(F.col("out_degree") > 0, 1)).alias("n_sources"),
        F.count(F.when(F.col("is_sink"), 1)).alias("n_sinks"),
        F.count(F.when((F.col("out_degree") > 0) & (F.col("in_degree") == 0), 1)).alias("n_unlinked_sources"),
    )
    loops = G.distinct_edges(edges).agg(F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("n_self_loops"))
    row = {**first.first().asDict(), **second.first().asDict(), **loops.first().asDict()}
    cols = ["n_lines", "n_malformed", "n_edges_raw", "n_edges", "n_sources", "n_sinks", "n_self_loops",
            "n_unlinked_sources"]
    return spark.createDataFrame([tuple(int(row[c] or 0) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def approx_distinct_nodes(spark: SparkSession, tables: str, lg_k: int = 16) -> DataFrame:
    """HLL estimates of the distinct sources and targets, in one aggregate over the lines."""
    edges, _ = _edges(spark, tables)
    return edges.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_k)).cast("double").alias("approx_sources"),
        F.hll_sketch_estimate(F.hll_sketch_agg("dst", lg_k)).cast("double").alias("approx_targets"),
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def approx_out_degree_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Out-degree quantiles from a mergeable quantile sketch (rank error about ``1/accuracy``)."""
    deg = G.out_degrees(_pairs(spark, tables))
    qs = [q for q in QUANTILES if q < 1.0]
    row = deg.agg(
        F.percentile_approx("outdeg", qs, accuracy).alias("p"), F.max("outdeg").alias("mx")
    ).first()
    values = list(row["p"] or []) + [row["mx"]]
    return spark.createDataFrame(
        [(float(q), None if v is None else float(v)) for q, v in zip(QUANTILES, values)], "q double, out_degree double"
    )


def link_rank_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Whole link job: read lines (quarantining short ones), rank, write ranks in order.

    Each round is written under ``out/rounds`` before the next starts, so a
    rerun with the same ``out`` resumes after the last completed round, if the
    edges are still the same; rounds of other edges lie in folders of their own.  The
    final ranks are written to ``out/ranks`` sorted by rank descending then
    node, with their 1-based position.
    """
    out = out or run_folder(spark, "link_rank_job")
    edges, bad = _edges(spark, tables)
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    pairs = G.distinct_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)  # freed once the ranks are prepared
    n, digest = pairs.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    pr = G.PageRank(spark, pairs, os.path.join(out, "rounds", f"{n}_{digest}"))
    ranks = pr.run(G.ROUNDS).select("node", "rank")
    ranked = with_position(ranks, [F.desc("rank"), F.asc("node")])
    target = os.path.join(out, "ranks")
    ranked.select("node", "rank", F.col("position").cast("bigint")).orderBy("position").write.mode(
        "overwrite"
    ).parquet(target)
    return spark.read.parquet(target)


def load_edge_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load edge list text files: one ``(file, line_no, src, dst)`` per well-formed line.

    Lines of fewer than two tokens go to ``out/quarantine`` with their file and line number.
    """
    edges, bad = read_edge_files(spark, path)
    bad.write.mode("overwrite").parquet(os.path.join(out or run_folder(spark, "load_edge_files"), "quarantine"))
    return edges


def page_click_depth(spark: SparkSession, tables: str, start: str = HOME) -> DataFrame:
    """How many clicks separate each page from the home page; null for pages that no path reaches."""
    return click_depths(_pairs(spark, tables), start)

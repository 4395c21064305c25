"""Site jobs over stored fetches: which fetch is current, what changed, and the site's own link graph."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lorekeep.functions.urls import origin, resolve, strip_fragment
from lorekeep.operators import graph as G
from lorekeep.operators import pages as P
from lorekeep.session import run_folder
from lorekeep.sources.pages import is_successful
from lorekeep.sources.store import write_table
from lorekeep.tables import load


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "wiki_pages")


def page_fetch_latest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per URL: the fetch later jobs read, fetch counts, failures and the last status.

    One grouped aggregate; unsuccessful fetches are also written to
    ``out/failed`` as a side table.
    """
    pages = _pages(spark, tables)
    ok = is_successful(pages)
    out = out or run_folder(spark, "page_fetch_latest")
    pages.filter(~ok).drop("html").write.mode("overwrite").parquet(os.path.join(out, "failed"))
    order = F.struct("fetched_at", "page_id")
    ok_col = F.col("ok")
    best = F.max_by(F.when(ok_col, F.struct("page_id", "fetched_at")), F.when(ok_col, order))
    return (
        pages.select("url", "page_id", "fetched_at", "http_status", ok.alias("ok"))
        .groupBy("url")
        .agg(
            best.alias("b"),
            F.count("*").alias("n_fetches"),
            F.count(F.when(~F.col("ok"), 1)).alias("n_failed"),
            F.max_by("http_status", order).alias("last_status"),
        )
        .select(
            "url",
            F.col("b.page_id").alias("page_id"),
            F.col("b.fetched_at").alias("fetched_at"),
            F.col("n_fetches").cast("bigint"),
            F.col("n_failed").cast("bigint"),
            F.col("last_status").cast("int"),
        )
    )


def page_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Successful fetches whose html differs from the previous successful fetch of the URL.

    Only a SHA-256 digest of each page travels through the shuffle, not the page.
    """
    pages = _pages(spark, tables)
    succ = pages.filter(is_successful(pages)).select(
        "page_id", "url", "fetched_at", F.sha2("html", 256).alias("h"), F.length("html").alias("n")
    )
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    prev = succ.select(
        "page_id", "url", "fetched_at", "h", "n",
        F.lag("h").over(w).alias("ph"), F.lag("n").over(w).alias("pn"), F.lag("page_id").over(w).alias("previous_page_id"),
    )
    return prev.filter(F.col("previous_page_id").isNotNull() & ((F.col("h") != F.col("ph")) | (F.col("n") != F.col("pn")))).select(
        "page_id", "url", "fetched_at", "previous_page_id"
    )


def _anchors(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(src, dst)`` per anchor with an href on current pages (resolved, fragment removed), and current urls."""
    pages = _pages(spark, tables)
    a = P.scanned_pages(pages, "anchors").select(F.col("url").alias("src"), F.explode("scan.anchors").alias("a")).filter(
        F.col("a.href").isNotNull()
    )
    links = a.select("src", strip_fragment(resolve(F.col("a.href"), F.col("src"))).alias("dst"))
    return links, pages.filter(is_successful(pages)).select("url").distinct()


def crawl_link_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ``(src, dst)`` links between current pages, deduplicated before the join."""
    links, urls = _anchors(spark, tables)
    return links.distinct().join(urls.withColumnRenamed("url", "dst"), "dst", "left_semi").select("src", "dst")


def crawl_link_graph_summary(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One row of counts of the link graph found in the pages, to compare with those of the edge list.

    ``n_lines`` counts the anchors of current pages, ``n_malformed`` those that
    lead to no current page.  The pages are parsed once: anchors are counted
    per pair of pages, stored, and both the anchors and the graph summed up
    from there.
    """
    pages = _pages(spark, tables)
    anchors = P.scanned_pages(pages, "anchors").select(F.col("url").alias("src"), F.explode("scan.anchors.href").alias("href"))
    pairs = anchors.groupBy("src", strip_fragment(resolve(F.col("href"), F.col("src"))).alias("dst")).agg(F.count("*").alias("n"))
    urls = pages.filter(is_successful(pages)).select(F.col("url").alias("dst"), F.lit(True).alias("current")).distinct()
    links = write_table(pairs.join(urls, "dst", "left"), out or run_folder(spark, "crawl_link_graph_summary"))
    edges = links.filter("current")
    degrees = G.node_degrees(edges)
    is_source, is_target = F.col("out_degree") > 0, F.col("in_degree") > 0
    of_anchors = links.agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(F.col("current").isNull(), F.col("n"))).alias("n_malformed"),
        F.sum(F.when(F.col("current"), F.col("n"))).alias("n_edges_raw"),
        F.count("current").alias("n_edges"),
        F.count(F.when(F.col("current") & (F.col("src") == F.col("dst")), 1)).alias("n_self_loops"),
    )
    of_nodes = degrees.agg(
        F.count(F.when(is_source, 1)).alias("n_sources"),
        F.count(F.when(~is_source, 1)).alias("n_sinks"),
        F.count(F.when(is_source & ~is_target, 1)).alias("n_unlinked_sources"),
    )
    counts = ["n_lines", "n_malformed", "n_edges_raw", "n_edges", "n_sources", "n_sinks", "n_self_loops", "n_unlinked_sources"]
    both = of_anchors.unionByName(of_nodes, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def crawl_link_graph_rank(spark: SparkSession, tables: str) -> DataFrame:
    return G.pagerank(spark, crawl_link_edges(spark, tables))


def dead_links(spark: SparkSession, tables: str) -> DataFrame:
    """Same-site links to URLs without a current page, with anchor counts and a reason."""
    links, urls = _anchors(spark, tables)
    same_site = links.filter(origin(F.col("dst")) == origin(F.col("src")))
    counted = same_site.groupBy("src", "dst").agg(F.count("*").alias("n_anchors"))
    dead = counted.join(urls.withColumnRenamed("url", "dst"), "dst", "left_anti")
    seen = _pages(spark, tables).select(F.col("url").alias("dst")).distinct().withColumn("seen", F.lit(True))
    return dead.join(seen, "dst", "left").select(
        "src", "dst", F.col("n_anchors").cast("bigint"),
        F.when(F.col("seen"), "failed").otherwise("missing").alias("reason"),
    )


def extract_listing_links(spark: SparkSession, tables: str) -> DataFrame:
    return P.extract_listing_links(P.scanned_pages(_pages(spark, tables), "anchors"))


def extract_creature_name(spark: SparkSession, tables: str) -> DataFrame:
    return P.extract_creature_name(P.scanned_pages(_pages(spark, tables), "title_text", "level_text"))


def extract_spell_refs(spark: SparkSession, tables: str) -> DataFrame:
    return P.extract_spell_refs(P.scanned_pages(_pages(spark, tables), "anchors"))


def page_fetch_failures_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """``(day, http_status, n_failed, n_urls)``: unusable fetches per day and status, to watch crawl health.

    A fetch is unusable when it is not a 200 with a non-empty body, so a 200
    with an empty body counts under status 200.  ``day`` is the calendar day
    of ``fetched_at`` in the session time zone (UTC in the recommended
    settings).  Both counts are combined map-side; the distinct URL count is
    planned as a first aggregate on ``(day, status, url)``, so one busy day
    spreads over many tasks.
    """
    pages = _pages(spark, tables)
    failed = pages.filter(~is_successful(pages))
    return failed.groupBy(F.to_date("fetched_at").alias("day"), F.col("http_status").cast("int")).agg(
        F.count("*").cast("bigint").alias("n_failed"), F.countDistinct("url").cast("bigint").alias("n_urls")
    )

"""Rulebook jobs: how the rules of one spell rest on those of another."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.functions.page_scan import scan_pages
from lorekeep.functions.text import unescape_html
from lorekeep.functions.urls import resolve, strip_fragment
from lorekeep.operators import pages as P
from lorekeep.operators.chains import follow_chains
from lorekeep.operators.fields import description_of
from lorekeep.operators.graph import pagerank
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table
from lorekeep.tables import load

# An anchor right after "functions like": its attributes.
MODEL = r"(?i)functions like\s*<a(\s[^>]*)>"
HREF = r"""(?i)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def model_href(description: Column) -> Column:
    """The href of the first link in a description that follows the words "functions like"; null if none."""
    anchors = F.flatten(F.transform(description, lambda block: F.regexp_extract_all(block, F.lit(MODEL), F.lit(1))))
    first = F.get(F.filter(anchors, lambda a: a.rlike(HREF)), 0)
    return unescape_html(F.concat(*[F.regexp_extract(first, HREF, k) for k in (1, 2, 3)]))


def _rulebook(spark: SparkSession, tables: str) -> DataFrame:
    """(url, title, description) of every current spell page of the rulebook."""
    scanned = P.scanned_pages(load(spark, tables, "rulebook_pages"), "title", "blocks")
    return P.extract_page_blocks(scanned).select("url", "title", description_of(F.col("blocks")).alias("description"))


def spell_rules_base(spark: SparkSession, tables: str) -> DataFrame:
    """The spell whose full rules each rulebook spell finally rests on.

    A spell that "functions like" another keeps that spell's rules except as
    noted, so its own page is not enough to play it.  One row per spell:
    ``outcome`` is ``base`` (with ``base_url`` and the number of steps),
    ``missing`` where the trail ends at a page that is no spell, or ``cycle``.
    """
    spells = _rulebook(spark, tables)
    steps = spells.select(
        F.col("url").alias("node"), strip_fragment(resolve(model_href(F.col("description")), F.col("url"))).alias("next")
    )
    return follow_chains(steps).toDF("url", "outcome", "base_url", "depth")


def description_links(spells: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` links from a spell's description to another spell page, or to its own."""
    blocks = spells.select("url", F.explode("description").alias("html"))
    links = scan_pages(blocks).select("url", F.explode("scan.anchors.href").alias("href")).where("href IS NOT NULL")
    ends = links.select(F.col("url").alias("src"), strip_fragment(resolve(F.col("href"), F.col("url"))).alias("dst")).distinct()
    return ends.join(spells.select(F.col("url").alias("dst")), "dst", "left_semi").select("src", "dst")


def spell_reference_rank(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(url, title, rank, n_citing)``: which spells the rules of others rest on.

    A change to a highly ranked spell touches many others.  Pages are ranked
    over the links in their descriptions; ``rank`` is null for a spell that
    links to none, ``n_citing`` counts the spells that link to it.
    """
    out = out or run_folder(spark, "spell_reference_rank")
    spells = write_table(_rulebook(spark, tables), os.path.join(out, "spells"))
    links = write_table(description_links(spells), os.path.join(out, "links"))
    ranks = pagerank(spark, links, folder=os.path.join(out, "ranks")).withColumnRenamed("node", "url")
    citing = links.groupBy(F.col("dst").alias("url")).agg(F.count("*").alias("n_citing"))
    return spells.join(ranks, "url", "left").join(citing, "url", "left").select(
        "url", "title", "rank", F.coalesce("n_citing", F.lit(0)).cast("bigint").alias("n_citing")
    )

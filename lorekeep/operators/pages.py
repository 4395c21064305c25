"""Extraction jobs over stored page fetches.

Each job reads the current fetch of every URL, parsed once
(:func:`scanned_pages`), and applies its rules as Spark expressions.
Nothing is fetched over the network: the crawl is re-run over stored pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.page_scan import SCAN, scan_pages
from lorekeep.functions.text import py_strip, slug_name, title_runs
from lorekeep.functions.urls import resolve, url_path
from lorekeep.operators.fields import spell_record
from lorekeep.operators.history import record_versions
from lorekeep.sources.pages import is_successful
from lorekeep.tables import SPELL_FIELDS

SPELL_PATH = r"^/magic/all-spells/[^/]+/[^/]+/$"
LISTING_PATH = "/bestiary/monster-listings/"
# Bestiary links the listing crawl follows: two lower-case path levels, no templates.
LISTING_INCLUDE = r"monster-listings/[a-z]+/[a-z]+"
LISTING_EXCLUDE = "templates/"


def scanned_pages(wiki_pages: DataFrame, *parts: str) -> DataFrame:
    """``(url, page_id, fetched_at, scan)`` for the current fetch of every URL.

    The current fetch is the successful one with the greatest ``fetched_at``
    (ties: greater ``page_id``).  ``scan`` holds the named ``parts`` of the
    parsed page, or all.  Fetches are parsed where they are read, so what is
    sorted and shuffled to pick the current ones is those parts, never pages.
    """
    fetched = wiki_pages.filter(is_successful(wiki_pages)).select("url", "page_id", "fetched_at", "html")
    scan = F.struct(*[F.col(f"scan.{p}").alias(p) for p in parts or SCAN.names])
    current = F.max_by(F.struct("page_id", "fetched_at", "scan"), F.struct("fetched_at", "page_id"))
    return scan_pages(fetched).withColumn("scan", scan).groupBy("url").agg(current.alias("c")).select("url", "c.*")


def extract_page_blocks(scanned: DataFrame) -> DataFrame:
    """``(url, title, blocks)``: first ``h1`` and article paragraphs; pages lacking either are dropped."""
    return scanned.select("url", F.col("scan.title").alias("title"), F.col("scan.blocks").alias("blocks")).filter(
        F.col("title").isNotNull() & (F.size("blocks") > 0)
    )


def is_spell_page(url_col="url"):
    return url_path(F.col(url_col)).rlike(SPELL_PATH)


def spell_page_blocks(wiki_pages: DataFrame) -> DataFrame:
    """Page blocks of spell pages (``/magic/all-spells/<letter>/<slug>/``)."""
    return extract_page_blocks(scanned_pages(wiki_pages.filter(is_spell_page()), "title", "blocks"))


def build_spells(wiki_pages: DataFrame) -> DataFrame:
    """Nested spell records of every stored spell page."""
    return spell_record(spell_page_blocks(wiki_pages))


def spell_history(wiki_pages: DataFrame) -> DataFrame:
    """Every version of every spell record, with the time it was in force.

    ``(url, version, page_id, valid_from, valid_to)`` and the record's fields.
    A fetched page without a heading or paragraphs has no record and ends the
    version before it.  Rows without ``valid_to`` are those of :func:`build_spells`.
    """
    fetched = wiki_pages.filter(is_successful(wiki_pages) & is_spell_page()).select("url", "page_id", "fetched_at", "html")
    scanned = scan_pages(fetched).select("url", "page_id", "fetched_at", "scan.title", "scan.blocks")
    has_record = (F.col("title").isNotNull() & (F.size("blocks") > 0)).alias("has_record")
    records = spell_record(scanned.select("*", has_record), "page_id", "fetched_at", "has_record").select(
        "url", "page_id", "fetched_at", F.when(F.col("has_record"), F.struct(*SPELL_FIELDS)).alias("record")
    )
    return record_versions(records, "url", "fetched_at", "page_id", "record").select(
        "url", "version", "page_id", "valid_from", "valid_to", "record.*"
    )


def extract_index_links(scanned: DataFrame) -> DataFrame:
    """``(url, pos, href)``: first anchor of each ``.ogn-childpages ul > li``, resolved, fragment kept.

    An anchor without an ``href`` gives ``''``, as a browser's ``a.href`` does.
    """
    href = F.col("l.href")
    return scanned.select("url", F.explode("scan.child_links").alias("l")).select(
        "url",
        F.col("l.pos").alias("pos"),
        F.when(href.isNull(), F.lit("")).otherwise(resolve(href, F.col("url"))).alias("href"),
    )


def extract_listing_links(scanned: DataFrame) -> DataFrame:
    """``(url, pos, href)``: raw hrefs pointing at a two-level bestiary path, not templates.

    ``pos`` counts the page's anchors that have an ``href``.
    """
    with_href = F.filter("scan.anchors", lambda a: a["href"].isNotNull())
    return (
        scanned.select("url", F.posexplode(with_href).alias("pos", "a"))
        .select("url", F.col("pos").cast("int").alias("pos"), F.col("a.href").alias("href"))
        .filter(F.col("href").rlike(LISTING_INCLUDE) & ~F.col("href").contains(LISTING_EXCLUDE))
    )


def _creature_name_cols():
    slug = title_runs(F.translate(F.substring_index(F.regexp_replace("url", "/$", ""), "/", -1), "-", " "))
    t, lv = F.col("scan.title_text"), F.col("scan.level_text")
    name = F.when(t.isNotNull(), py_strip(t)).when(lv.isNotNull(), py_strip(lv)).otherwise(slug)
    source = F.when(t.isNotNull(), "title").when(lv.isNotNull(), "level").otherwise("slug")
    return name.alias("name"), source.alias("source")


def _spell_refs_col():
    refs = F.filter("scan.anchors", lambda a: a["cls"] == "spell")
    return F.transform(refs, lambda a: slug_name(F.coalesce(a["href"], F.lit("")))).alias("spells")


def extract_creature_name(scanned: DataFrame) -> DataFrame:
    """``(url, name, source)`` from ``p.title``, else the level badge's parent, else the URL slug."""
    return scanned.select("url", *_creature_name_cols())


def extract_spell_refs(scanned: DataFrame) -> DataFrame:
    """``(url, spells)``: slug names of the page's ``a class="spell"`` anchors, in order, with repeats."""
    return scanned.select("url", _spell_refs_col())

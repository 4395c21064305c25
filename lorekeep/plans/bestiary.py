"""Bestiary jobs: creature records, the spell-to-creatures index and its graph.

Two inputs feed them: the scraped ``creature_records`` table, and the stored
pages themselves, from which creature records are rebuilt by crawling the
bestiary listing through its hub pages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.functions.urls import url_path
from lorekeep.operators import index as I
from lorekeep.operators import pages as P
from lorekeep.operators.crawl import expand_subpages as _expand
from lorekeep.session import run_folder
from lorekeep.sources import sinks
from lorekeep.tables import CREATURE_RECORDS, load

# -- from the scraped records ----------------------------------------------------


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "creature_records")


def _postings(spark: SparkSession, tables: str) -> DataFrame:
    return I.explode_postings(_records(spark, tables))


def explode_postings(spark: SparkSession, tables: str) -> DataFrame:
    return _postings(spark, tables)


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    return I.inverted_index(_postings(spark, tables))


def inverted_index_text(spark: SparkSession, tables: str) -> DataFrame:
    """``(spell, n_creatures, creatures)`` with the sorted creature names joined by `` | ``, for reports."""
    index = I.inverted_index(_postings(spark, tables))
    return index.select("spell", "n_creatures", F.array_join("creatures", " | ").alias("creatures"))


def graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    return I.graph_edges(_postings(spark, tables))


def graph_vertices(spark: SparkSession, tables: str) -> DataFrame:
    edges = I.graph_edges(_postings(spark, tables))
    return I.graph_vertices(edges.select(F.col("source").alias("spell")), edges)


def spell_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    return I.spell_cooccurrence(I.graph_edges(_postings(spark, tables)))


def spell_popularity_topk(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    return I.spell_popularity_topk(_postings(spark, tables), k)


def creature_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return I.creature_name_collisions(_records(spark, tables))


def approx_creatures_per_spell(spark: SparkSession, tables: str) -> DataFrame:
    return I.approx_creatures_per_spell(_postings(spark, tables))


def approx_top_spells(spark: SparkSession, tables: str) -> DataFrame:
    return I.approx_top_spells(_postings(spark, tables))


def spell_creature_graph_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Whole graph job: postings → coloured vertices and edges → one GEXF document, read back."""
    out = out or run_folder(spark, "spell_creature_graph_export")
    edges = I.graph_edges(_postings(spark, tables))
    path = os.path.join(out, "graph.gexf")
    sinks.write_gexf(I.graph_vertices(edges.select(F.col("source").alias("spell")), edges), edges, path)
    return sinks.read_gexf(spark, path)


# -- rebuilt from stored pages ---------------------------------------------------


def bestiary_pages(wiki_pages: DataFrame) -> DataFrame:
    """One parse of every current page into what the bestiary crawl needs.

    ``(url, is_hub, hub_links, seeds, name, spells)``: ``seeds`` are the kept
    listing links of bestiary listing pages (empty elsewhere).
    """
    scanned = P.scanned_pages(wiki_pages, "anchors", "is_hub", "title_text", "level_text")
    name, _ = P._creature_name_cols()
    hub_links = F.transform(
        F.filter("scan.anchors", lambda a: a["hub_link"] & a["href"].isNotNull()), lambda a: a["href"]
    )
    kept = F.transform(
        F.filter(
            "scan.anchors",
            lambda a: a["href"].isNotNull()
            & a["href"].rlike(P.LISTING_INCLUDE)
            & ~a["href"].contains(P.LISTING_EXCLUDE),
        ),
        lambda a: a["href"],
    )
    is_listing = url_path(F.col("url")) == P.LISTING_PATH
    return scanned.select(
        "url",
        F.col("scan.is_hub").alias("is_hub"),
        hub_links.alias("hub_links"),
        F.when(is_listing, kept).otherwise(F.array().cast("array<string>")).alias("seeds"),
        name,
        P._spell_refs_col(),
    )


def _crawl(spark: SparkSession, tables: str, out: str) -> tuple[DataFrame, DataFrame]:
    pages_path = os.path.join(out, "pages")
    bestiary_pages(load(spark, tables, "wiki_pages")).write.mode("overwrite").parquet(pages_path)
    pages = spark.read.parquet(pages_path)
    seeds = pages.select(F.explode("seeds").alias("url"))
    reached = _expand(spark, seeds, pages, os.path.join(out, "crawl"))
    return pages, reached


def expand_subpages(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(url, depth)`` of the non-hub pages reached from the bestiary listing."""
    _, reached = _crawl(spark, tables, out or run_folder(spark, "expand_subpages"))
    return reached


def _build_creatures(spark: SparkSession, tables: str, out: str) -> DataFrame:
    pages, reached = _crawl(spark, tables, out)
    return pages.join(reached.select("url"), "url", "left_semi").select(
        F.col("url").alias("link"), "name", "spells"
    )


def build_creatures(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(link, name, spells)`` for every non-hub bestiary page reached from the listing."""
    return _build_creatures(spark, tables, out or run_folder(spark, "build_creatures"))


def creature_catalogue_build(spark: SparkSession, tables: str, out: str | None = None,
                             shards: int | None = None) -> DataFrame:
    """Whole bestiary job: crawl, extract, save records as JSON arrays (one per file), read back."""
    out = out or run_folder(spark, "creature_catalogue_build")
    records = _build_creatures(spark, tables, out)
    path = os.path.join(out, "creatures")
    sinks.write_json_array(records, path, shards=shards or int(spark.conf.get("spark.sql.shuffle.partitions")),
                           key="link")
    return sinks.read_json_array(spark, path, CREATURE_RECORDS).select("link", "name", "spells")


def creature_catalogue_diff(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(link, change, n_old_rows)``: added, removed and changed links between scraped and rebuilt records."""
    old = _records(spark, tables).distinct()
    new = _build_creatures(spark, tables, out or run_folder(spark, "creature_catalogue_diff"))
    old_g = old.groupBy("link").agg(
        F.count("*").alias("n_old_rows"), F.first(F.struct("name", "spells")).alias("o")
    )
    j = old_g.join(new.select("link", F.struct("name", "spells").alias("n")), "link", "full_outer")
    change = (
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .when(F.col("n_old_rows") > 1, "changed")
        .when(~F.col("o").eqNullSafe(F.col("n")), "changed")
    )
    return j.select("link", change.alias("change"), F.coalesce("n_old_rows", F.lit(0)).cast("bigint").alias("n_old_rows")).filter(
        F.col("change").isNotNull()
    )


def bestiary_graph_end_to_end(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Stored pages → creature records → spell index → coloured graph, writing each stage.

    Returns ``(id, kind, r, g, b, a, n_edges)`` per vertex.
    """
    out = out or run_folder(spark, "bestiary_graph_end_to_end")
    records = _build_creatures(spark, tables, out)
    rec_path = os.path.join(out, "creatures")
    sinks.write_json_array(records, rec_path, shards=int(spark.conf.get("spark.sql.shuffle.partitions")), key="link")
    saved = sinks.read_json_array(spark, rec_path, CREATURE_RECORDS)
    index = I.inverted_index(I.explode_postings(saved))
    idx_path = os.path.join(out, "index")
    sinks.write_json_lines(index.select("spell", "creatures"), idx_path, names=["Sort", "Liste des créatures"])
    index = spark.read.schema("`Sort` string, `Liste des créatures` array<string>").json(idx_path).toDF(
        "spell", "creatures"
    )
    edges = I.index_edges(index)
    vertices = I.graph_vertices(index, edges)
    sinks.write_gexf(vertices, edges, os.path.join(out, "graph.gexf"))
    return I.vertex_degrees(vertices, edges)


def creature_spell_count_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact quantiles of distinct spells per creature name, to size the buckets that split hot creatures."""
    return I.spell_count_quantiles(I.graph_edges(_postings(spark, tables)))

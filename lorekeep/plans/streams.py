"""The incremental jobs over the stored tables, read as streams where they lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorekeep.session import run_folder
from lorekeep.streaming import edits, jobs
from lorekeep.tables import table_path


def spell_catalogue_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The spell catalogue, kept up to date from page fetches as they arrive."""
    return jobs.spell_catalogue_stream(spark, table_path(tables, "wiki_pages"), run_folder(spark, "spell_catalogue_stream"))


def creature_index_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The spell-to-creatures index, kept up to date from scraped records as they arrive."""
    return jobs.creature_index_stream(spark, table_path(tables, "creature_records"), run_folder(spark, "creature_index_stream"))


def edge_degree_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Out-degrees of the link graph, kept up to date from edge lines as they arrive."""
    return jobs.edge_degree_stream(spark, table_path(tables, "edge_lines"), run_folder(spark, "edge_degree_stream"))


def creature_index_live(spark: SparkSession, tables: str) -> DataFrame:
    """The spell-to-creatures index over edits as they arrive, without creatures that lost a spell since."""
    return edits.creature_index_live(spark, table_path(tables, "creature_edits"), run_folder(spark, "creature_index_live"))

"""Incremental jobs with Structured Streaming.

Each job reads a folder of parquet files as a stream (new files are new
input), keeps its progress and state in a checkpoint folder, and writes
through an exactly-once sink, so it can be stopped and restarted at any
point: a restart resumes from the last committed batch, a replayed batch
overwrites its own output, and state (the distinct pairs already seen) comes
back from the checkpoint.  ``run`` processes everything available and stops
(``availableNow``); the same queries run continuously with another trigger.

* :func:`creature_index_stream` — deduplicated ``(spell, creature)`` postings;
  the index is grouped from them on read.
* :func:`edge_degree_stream` — deduplicated edges plus a quarantine of short
  lines; out-degrees are counted from them on read.
* :func:`spell_catalogue_stream` — a log of spell records stamped with their
  fetch time; the catalogue keeps, per url, the newest successful fetch, so a
  late, older fetch never overwrites a newer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.operators import fields as X
from lorekeep.operators import index as I
from lorekeep.operators import pages as P
from lorekeep.sources.edges import split_edge_lines
from lorekeep.sources import store
from lorekeep.tables import CREATURE_RECORDS, EDGE_LINES, SPELL, SPELL_FIELDS, WIKI_PAGES


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A stream over the parquet table ``path``; files added later to a folder are new input."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if store.is_file(spark, path):  # a stream source must be a folder
        path, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def _file_sink(df: DataFrame, path: str, checkpoint: str):
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# -- creature index -----------------------------------------------------------


def creature_index_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run the incremental index over the creature record files in ``source``; return the index."""
    records = _source(spark, source, CREATURE_RECORDS, max_files)
    pairs = I.explode_postings(records).dropDuplicates(["spell", "creature"])
    q = _file_sink(pairs, os.path.join(out, "pairs"), os.path.join(out, "_checkpoint", "pairs"))
    q.awaitTermination()
    return creature_index(spark, out)


def creature_index(spark: SparkSession, out: str) -> DataFrame:
    """The current index: committed pairs grouped per spell."""
    pairs = spark.read.schema("spell string, creature string").parquet(os.path.join(out, "pairs"))
    return I.inverted_index(pairs)


# -- edge out-degrees ------------------------------------------------------------


def edge_degree_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run the incremental out-degree job over the edge line files in ``source``; return the degrees."""
    lines = _source(spark, source, EDGE_LINES, max_files)
    edges, bad = split_edge_lines(lines)
    pairs = edges.select("src", "dst").dropDuplicates(["src", "dst"])
    q1 = _file_sink(pairs, os.path.join(out, "pairs"), os.path.join(out, "_checkpoint", "pairs"))
    q2 = _file_sink(bad, os.path.join(out, "quarantine"), os.path.join(out, "_checkpoint", "quarantine"))
    q1.awaitTermination()
    q2.awaitTermination()
    return edge_degrees(spark, out)


def edge_degrees(spark: SparkSession, out: str) -> DataFrame:
    pairs = spark.read.schema("src string, dst string").parquet(os.path.join(out, "pairs"))
    return pairs.groupBy("src").agg(F.count("*").cast("bigint").alias("out_degree"))


# -- spell catalogue -----------------------------------------------------------


def _catalogue_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        scanned = P.scanned_pages(batch.filter(P.is_spell_page()), "title", "blocks")
        # Written once, as accepted and rejected pages both read it.
        blocks = store.write_table(
            scanned.select("url", "page_id", "fetched_at", "scan.*"), os.path.join(out, "blocks", f"batch={batch_id}")
        )
        accepted = blocks.filter(F.col("title").isNotNull() & (F.size("blocks") > 0))
        records = X.spell_record(accepted.select("url", "title", "blocks"))
        stamped = accepted.select("url", "page_id", "fetched_at").join(records, "url")
        rejected = blocks.filter(~(F.col("title").isNotNull() & (F.size("blocks") > 0))).select(
            "url", "page_id", "fetched_at"
        )
        rows = stamped.withColumn("rejected", F.lit(False)).unionByName(
            rejected.withColumn("rejected", F.lit(True)), allowMissingColumns=True
        )
        rows.write.mode("overwrite").parquet(os.path.join(out, "log", f"batch={batch_id}"))

    return write


def spell_catalogue_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run the incremental spell catalogue over the page fetch files in ``source``; return the catalogue.

    Each micro-batch parses its pages once, keeps the newest successful fetch
    per url within the batch and appends the records (or a rejection marker) to a log folder
    named by batch id, so a replayed batch rewrites the same folder.  The
    catalogue is then upserted by url from the log batches not yet folded in:
    the newest fetch wins.
    """
    pages = _source(spark, source, WIKI_PAGES, max_files)
    q = (
        pages.writeStream.foreachBatch(_catalogue_batch(out))
        .option("checkpointLocation", os.path.join(out, "_checkpoint", "log"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return compact_catalogue(spark, out)


def compact_catalogue(spark: SparkSession, out: str) -> DataFrame:
    """Fold the log batches not yet compacted into ``out/state``; return the catalogue.

    The state holds, per url, the newest fetch seen so far with its version
    ``(fetched_at, page_id)`` and whether it was rejected (a tombstone, so a
    late older fetch still cannot win).  Each compaction reads the last state
    version and only the log batches written after it, so its cost follows
    the new input, not the whole history; it writes ``state/upto=K`` where
    ``K`` is the last folded batch id.  The catalogue is the accepted rows.
    """
    log_path = os.path.join(out, "log")
    state_root = os.path.join(out, "state")
    batches = sorted(int(n.split("=", 1)[1]) for n in store.list_names(spark, log_path) if n.startswith("batch="))
    done = [int(n.split("=", 1)[1]) for n in store.list_names(spark, state_root) if n.startswith("upto=")
            and store.is_complete(spark, os.path.join(state_root, n))]
    last = max(done, default=-1)
    new = [b for b in batches if b > last]
    cols = ["url", "fetched_at", "page_id", "rejected", *SPELL_FIELDS]
    if new:
        fresh = spark.read.parquet(*[os.path.join(log_path, f"batch={b}") for b in new]).select(*cols)
        if last >= 0:
            fresh = spark.read.parquet(os.path.join(state_root, f"upto={last}")).select(*cols).unionByName(fresh)
        version = F.struct("fetched_at", "page_id")
        newest = fresh.groupBy("url").agg(F.max_by(F.struct(*cols[1:]), version).alias("b"))
        last = new[-1]
        newest.select("url", *[F.col(f"b.{c}").alias(c) for c in cols[1:]]).write.mode("overwrite").parquet(
            os.path.join(state_root, f"upto={last}")
        )
    if last < 0:
        return spark.createDataFrame([], SPELL)
    state = spark.read.parquet(os.path.join(state_root, f"upto={last}"))
    return state.filter(~F.col("rejected")).select("url", *SPELL_FIELDS)

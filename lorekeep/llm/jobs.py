"""Corpus jobs: each applies one operator to a whole stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.llm import collocations, line_dedup, mixing, near_duplicates, packing, quality_model, quality_rules, repeats, similar_vectors, toxicity, warc
from lorekeep.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents at target source weights takes from each."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later occurrences of three-line passages found elsewhere."""
    return line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the packed training sequences."""
    return packing.pack(_table(spark, tables_dir, "documents"))


def _labelled(spark: SparkSession, tables_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """(key, label, text) of the labelled documents outside the held-out fold.

    A document with several labels gets the more frequent one; ties count as 1.
    """
    labels = (
        _table(spark, tables_dir, "labels").where(fold("doc_id", folds) != held_out)
        .groupBy("doc_id").agg(F.round(F.avg(label)).cast("int").alias("label"))
    )
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.join(labels, "doc_id").withColumnRenamed("doc_id", "key")


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to; null ids count as id ''."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score of every document; a quarter of the labels stays unseen."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text")
    scored = quality_model.score(docs, quality_model.train(_labelled(spark, tables_dir, "quality", 4, 2)))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic; a fifth of the labels stays unseen."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")
    scored = toxicity.score(docs, toxicity.train(_labelled(spark, tables_dir, "toxic", 5, 0)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by five-word shingles."""
    return near_duplicates.duplicate_groups(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings that point nearly the same way."""
    return similar_vectors.similar_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    return warc.archived_pages(spark, _table(spark, tables_dir, "pages"), run_folder(spark, "archives"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats, byte for byte, somewhere in the corpus."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))

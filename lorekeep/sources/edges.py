"""Edge list sources: text lines of ``source target [more tokens]``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lorekeep.functions.text import EDGE_NONSPACE
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table


def edge_tokens(line):
    """Tokens of an edge line: the maximal runs of non-white-space characters.

    The same tokens as trimming the line and splitting it on runs of white
    space, found in one regex pass.
    """
    return F.regexp_extract_all(line, F.lit(f"({EDGE_NONSPACE}+)"), 1)


def split_edge_lines(edge_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(edges, quarantine)`` from a ``(file, line_no, line)`` table.

    A line is trimmed and split on runs of white space; the first two tokens
    are the edge and further tokens are ignored.  Lines with fewer than two
    tokens (blank ones included) go to the quarantine with their position.
    """
    tok = edge_lines.select("file", "line_no", "line", edge_tokens(F.col("line")).alias("t"))
    good = F.size("t") >= 2
    edges = tok.filter(good).select("file", "line_no", F.col("t")[0].alias("src"), F.col("t")[1].alias("dst"))
    bad = tok.filter(~good).select("file", "line_no", "line")
    return edges, bad


def read_edge_list(edge_lines: DataFrame) -> DataFrame:
    """``(file, line_no, src, dst)`` for every well-formed line; repeats and self-loops stay."""
    return split_edge_lines(edge_lines)[0]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line_no, line)`` of text files, with exact 1-based line numbers.

    Lines end at LF, CR LF or a lone CR.  Large files are read in splits, by
    many tasks: each line is placed within its split, and the lines of the
    splits before it in the file are added.  The placed lines are written to
    the run's shared folder first, since a second reading may be split
    elsewhere.  ``file`` is the value of a partition folder ``file=...``, else
    the file's path.
    """
    lines = spark.read.text(path)
    name = F.col("file").cast("string") if "file" in lines.columns else F.col("_metadata.file_path")
    placed = write_table(
        lines.select(
            name.alias("file"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
            # Ascending in the order of reading, so without gaps within a split.
            F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
        ),
        run_folder(spark, "text-lines"),
    )
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        placed.groupBy("path", "split").agg(F.count("*").alias("n"), F.min("place").alias("first"))
        .select("path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    )
    return placed.join(splits, ["path", "split"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_edge_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(edges, quarantine)`` of edge list text files, both with file and line number."""
    return split_edge_lines(read_text_lines(spark, path))

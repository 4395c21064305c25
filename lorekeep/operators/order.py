"""Global ordering helpers: top-k and dense 1-based positions at scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

# `monotonically_increasing_id` keeps a row's partition above this bit and its place there below.
_PLACE_BITS = 33


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so nothing large reaches one task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def with_position(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Add the 1-based place of every row in the total order ``order``.

    A plain ``row_number()`` over an unpartitioned window would send every row
    to one task.  Instead rows are range-partitioned and sorted, each partition
    is numbered in place, and the number of rows in the partitions before it is
    added.  The numbered rows are written to the run's shared folder, so a lost
    executor can't renumber them.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = write_table(
        ordered.withColumn(position, F.monotonically_increasing_id()), run_folder(df.sparkSession, "positions")
    )
    part = F.shiftright(position, _PLACE_BITS)
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition, so the window and the broadcast stay small.
    counts = stored.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", before.alias("before"))
    within = F.col(f"s.{position}").bitwiseAND((1 << _PLACE_BITS) - 1)
    return (
        stored.alias("s")
        .join(F.broadcast(counts).alias("c"), F.shiftright(f"s.{position}", _PLACE_BITS) == F.col("c.part"))
        .select(*[f"s.`{c}`" for c in df.columns if c != position], (F.col("c.before") + within + 1).alias(position))
    )

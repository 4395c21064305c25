"""Histories of records: from single observations to the time each version was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_versions(observed: DataFrame, key: str, at: str, tie: str, record: str) -> DataFrame:
    """``(key, version, tie, valid_from, valid_to, record)`` per longest run of equal records of a key.

    Observations are taken in order of ``at``, then ``tie``; nulls and the
    order of lists count in the comparison.  A null ``record`` says that there
    was none at that time: it ends a version and gives no row.  ``tie`` and
    ``valid_from`` are those of a run's first observation, ``valid_to`` is the
    time of the first one after it (null while the version is in force).

    All steps share one shuffle and one sort by key and time.
    """
    in_order = Window.partitionBy(key).orderBy(at, tie)
    runs = observed.withColumn("_before", F.lag(record).over(in_order)).filter(
        ~F.col(record).eqNullSafe(F.col("_before"))
    )
    numbered = runs.select(
        key,
        F.count(record).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int").alias("version"),
        tie,
        F.col(at).alias("valid_from"),
        F.lead(at).over(in_order).alias("valid_to"),
        record,
    )
    return numbered.filter(F.col(record).isNotNull())

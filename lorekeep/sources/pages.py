"""Stored page fetches: which of them the extraction jobs can read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_successful(pages: DataFrame) -> Column:
    """A fetch is usable when it returned 200 with a non-empty body."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)

"""What a word is, as Column expressions shared by the text operators."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def whole_text(text: str | Column) -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """All words of a text in order: runs of anything but ASCII white space."""
    return F.regexp_extract_all(whole_text(text), F.lit(WORD), F.lit(0))


def spaced_words(text: str | Column) -> Column:
    """All words in order, each with the white space after it, the first also with that before it."""
    return F.regexp_extract_all(whole_text(text), F.lit(rf"(?:\A{SPACE}+)?{WORD}{SPACE}*"), F.lit(0))


def word_count(text: str | Column) -> Column:
    return F.size(words(text)).cast("long")


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once per row.

    The optimizer may copy an ordinary column's expression into every filter
    and lambda that uses it.  A generator of one row stops that.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def on_documents(operator: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Make an operator that selects or rewrites documents ignore and keep all columns but the documents' own.

    The others get neutral names while it runs, so none can clash with a
    column that the operator uses.
    """

    @functools.wraps(operator)
    def run(docs: DataFrame) -> DataFrame:
        names = [c if c in DOCUMENT else f"other{k}" for k, c in enumerate(docs.columns)]
        return operator(docs.toDF(*names)).select(*names).toDF(*docs.columns)

    return run

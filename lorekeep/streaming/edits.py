"""The spell-to-creatures index over a stream of creature edits, withdrawals included.

State holds each creature page's newest edit.  An edit that replaces it emits
only what changes: ``+1`` for each (spell, creature) pair the page now gives,
``-1`` for each it no longer gives.  These changes are appended to an
exactly-once sink, and a pair is in the index while its changes add up to more
than nothing, that is, while some page still gives it.  Edits may come late,
repeated and in any batches: an older edit than the one in state emits nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lorekeep.operators import index as I
from lorekeep.sources import store
from lorekeep.streaming.jobs import _file_sink, _source
from lorekeep.tables import CREATURE_EDITS

EDIT = "link string, edited_at long, edit_id long, creature string, spells array<string>"
NEWEST = "edited_at long, edit_id long, creature string, spells array<string>"
CHANGE = "spell string, creature string, change int"


def _newest_per_link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drops edits that a newer one in the same batch replaces, so a page edited very often shuffles little."""
    for batch in batches:
        yield batch.sort_values(["edited_at", "edit_id"]).drop_duplicates("link", keep="last")


def _changes(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The pairs that a page's newest edit adds to and takes from those of the edit before."""
    old = state.get if state.exists else (None, None, None, [])
    new = old
    for batch in batches:
        for edit in batch[["edited_at", "edit_id", "creature", "spells"]].itertuples(index=False, name=None):
            if new[0] is None or edit[:2] > tuple(new[:2]):
                new = edit
    if new is old:
        return
    state.update((int(new[0]), int(new[1]), new[2], list(new[3])))
    before, after = ({(spell, edit[2]) for spell in edit[3]} for edit in (old, new))
    rows = [(*pair, 1) for pair in sorted(after - before)] + [(*pair, -1) for pair in sorted(before - after)]
    yield pd.DataFrame(rows, columns=["spell", "creature", "change"])


def pair_changes(edits: DataFrame) -> DataFrame:
    """``(spell, creature, change)`` of a stream of edits.  Edits without a name or spells give no pair."""
    named = ~F.col("deleted") & (F.col("name") != "")
    listed = F.array_distinct(F.filter("spells", lambda s: s.isNotNull() & (s != "")))
    none = F.array().cast("array<string>")
    flat = edits.select(
        "link", F.unix_micros("edited_at").alias("edited_at"), "edit_id", F.coalesce("name", F.lit("")).alias("creature"),
        F.when(named, F.coalesce(listed, none)).otherwise(none).alias("spells"),
    )
    newest = flat.mapInPandas(_newest_per_link, EDIT)
    return newest.groupBy("link").applyInPandasWithState(_changes, CHANGE, NEWEST, "append", GroupStateTimeout.NoTimeout)


def creature_index_live(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Take in the new edit files of ``source``; return the index over the newest edit of every page."""
    changes = pair_changes(_source(spark, source, CREATURE_EDITS, max_files))
    _file_sink(changes, os.path.join(out, "changes"), os.path.join(out, "_checkpoint", "changes")).awaitTermination()
    return live_index(spark, out)


def live_index(spark: SparkSession, out: str) -> DataFrame:
    """The current index: pairs that at least one page still gives, grouped per spell."""
    path = os.path.join(out, "changes")
    changes = spark.read.schema(CHANGE).parquet(path) if store.exists(spark, path) else spark.createDataFrame([], CHANGE)
    given = changes.groupBy("spell", "creature").agg(F.sum("change").alias("pages")).filter("pages > 0")
    return I.inverted_index(given)

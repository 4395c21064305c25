"""Removing passages repeated across the corpus, by windows of three lines.

A window is three consecutive lines.  Of a window that occurs more than once,
the first occurrence stays (in order of document id) and the lines of the
later ones go, also where a later one overlaps the first: of five equal lines
one is left.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.words import WORD, computed

WINDOW_LINES = 3


def windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, at, window): hashes of all three-line windows holding a word."""
    i_th = lambda i, k: F.get("lines", i + k)
    at_each = F.transform(
        F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES),
        lambda i: F.struct(
            i.alias("at"),
            F.when(
                F.concat(*[i_th(i, k) for k in range(WINDOW_LINES)]).rlike(WORD),
                F.struct(*[F.xxhash64(F.lit(seed), *[i_th(i, k) for k in range(WINDOW_LINES)]) for seed in (1, 2)]),
            ).alias("window"),
        ),
    )
    return (
        computed(docs.select("doc_id", F.md5("text").alias("text_key"), "text"), lines=F.split("text", "\n"))
        .where(F.size("lines") >= WINDOW_LINES)
        .select("doc_id", "text_key", F.inline(at_each))
        .where("window is not null")
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without later occurrences of repeated three-line windows, plus ``n_removed`` lines.

    Lines end at a newline.  Documents of fewer than three lines, and null or
    empty texts, stay as they are.  Rows with the same id and text are one
    document to this rule: they keep or lose the same lines.  A null id comes
    after all others.  Other columns are passed through unchanged, but for
    ``n_chars``, which follows the text, and ``n_removed``, which is replaced.
    """
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "at")
    found = windows(docs)
    repeated = (
        found.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last").select("window", "first")
    )
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + WINDOW_LINES - 1))))
    removed = (
        found.join(repeated, "window").where(place != F.col("first"))
        .groupBy("doc_id", "text_key").agg(covered.alias("covered"))
    )
    flat = {c: f"column{k}" for k, c in enumerate(docs.columns)}  # whatever the columns of `docs` are called
    text = F.col(flat["text"])
    out = docs.toDF(*flat.values()).join(
        removed, F.col(flat["doc_id"]).eqNullSafe(F.col("doc_id")) & (F.md5(text) == F.col("text_key")), "left"
    )
    hit = F.col("covered").isNotNull()
    out = computed(out, lines=F.when(hit, F.split(text, "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    out = computed(out, kept=F.when(hit, kept))
    new = {"text": F.coalesce("kept", text)}
    if "n_chars" in flat:
        new["n_chars"] = F.when(hit, F.length("kept")).otherwise(F.col(flat["n_chars"]))
    return out.select(
        *[new.get(c, F.col(name)).cast(docs.schema[c].dataType).alias(c) for c, name in flat.items() if c != "n_removed"],
        F.coalesce(F.size("covered"), F.lit(0)).alias("n_removed"),
    )

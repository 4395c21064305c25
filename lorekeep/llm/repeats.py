"""Removing long byte strings that occur more than once anywhere in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts at
another place.  The work is narrowed before any suffix is sorted:

* Every such string is anchored at one of its short grams, the one with the
  least hash, so equal strings have equal anchors.  Neighbouring strings with
  one anchor form a run; only runs whose anchor occurs elsewhere can repeat.
* Runs of equal text repeat as a whole.  What remains are the edges of
  repeated passages: runs that share an anchor but differ in their text.  Their
  distinct texts go to shards, each with a suffix array, by anchor.
* An anchor with too many texts for a shard is dealt to several, and their
  sorted heads are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.text_bytes import Texts, mixed, powers, text_blocks
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

LENGTH = 200
GRAM = 16
SEGMENT = 1 << 21  # bytes anchored at a time
PLACE_BITS = 24
SHARD_BYTES = 4 << 20
TEXTS_PER_ANCHOR = 5000  # of one anchor in one shard

_random = np.random.default_rng(77)
_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(int(_random.integers(1, 2**62)) * 2 + 1)
_FACTOR_BACK = np.uint64(pow(int(_FACTOR), -1, 2**64))


def _rolled(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on, by doubling."""
    have, size, out, done = _VALUES[data], 1, None, 0
    while size <= length:
        if length & size:
            if out is None:
                out = have
            else:
                n = len(data) - done - size + 1
                out = out[:n] * np.uint64(pow(int(_FACTOR), size, 2**64)) + have[done : done + n]
            done += size
        if size * 2 <= length:
            have = have[:-size] * np.uint64(pow(int(_FACTOR), size, 2**64)) + have[size:]
        size *= 2
    return mixed(out)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the string from each place on: the place of its anchor, and all grams' hashes.

    Of equal grams in a string the first is the anchor, so equal strings agree.
    """
    grams = _rolled(data, GRAM)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, size, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    least = np.minimum(least[: len(least) - rest], least[rest:])
    return (least & low).astype(np.int64), grams


def _runs(texts: Texts) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, anchor, text hash, first, strings) of the runs of some texts."""
    data, starts = texts.data, texts.starts
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    for at in range(0, len(data) - LENGTH + 1, SEGMENT):
        own = data[at : at + SEGMENT + LENGTH - 1]
        anchor, grams = _anchors(own)
        text = owner[at : at + len(anchor)]
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
        text = text[new]
        # Strings that would cross the end of their text are none.
        end = np.minimum(np.append(new[1:], len(anchor)), starts[text + 1] - at - LENGTH + 1)
        some = end > new
        new, end, text = new[some], end[some], text[some]
        yield text, grams[anchor[new]].view(np.int64), _span_hashes(own, new, end + LENGTH - 1), new + at - starts[text], end - new


def _span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, from sums over all bytes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * powers(_FACTOR, len(data)))])
    spans = (sums[end] - sums[begin]) * powers(_FACTOR_BACK, len(data))[begin]
    return mixed(spans + (end - begin).astype(np.uint64)).view(np.int64)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_blocks(batch.column(1)):
            for text, *columns in _runs(texts):
                keys = batch.column(0).take(pa.array(text + texts.first))
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(c, pa.int64()) for c in columns)], names=["text_key", "anchor", "text_hash", "first", "n"]
                )


def suffix_groups(data: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``data`` a number shared by the suffixes that agree in ``length`` bytes.

    Larsson-Sadakane refinement: suffixes sorted by their first k bytes are
    sorted by 2k with the ranks of the suffixes k further on, and only those
    still tied are touched.  The last step overlaps the one before, so that
    ties at the end agree in exactly ``length`` bytes.  ``length`` is 8 or more;
    suffixes that end earlier are extended with zeros.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + n]
    order = np.argsort(key)
    heads = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank = np.zeros(n + length, np.int64)  # suffixes past the end rank lowest
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0)) + 1
    depth = 8
    while depth < length:
        alone = heads & np.append(heads[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        step = min(depth, length - depth)
        own = order[tied]
        key = rank[own].astype(np.uint64) << np.uint64(32) | rank[own + step].astype(np.uint64)
        by = np.argsort(key)
        own, key = own[by], key[by]
        order[tied] = own
        heads[tied] = np.concatenate([[True], key[1:] != key[:-1]])
        new = np.maximum.accumulate(np.where(heads[tied], tied, 0)) + 1
        rank[own] = new
        depth += step
    return rank[:n]


def _search_shard(shard: pa.Table) -> pa.Table:
    """Spans of each text that lie in strings found twice in the shard.

    Texts of anchors that span several shards also give their strings' hashes
    (``head``), each with its place, for the merge.
    """
    column = shard["bytes"].combine_chunks().cast(pa.large_binary())
    (block,) = _whole(column)
    data, starts = block
    group = suffix_groups(data, LENGTH)
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.arange(len(data)) + LENGTH <= starts[1:][owner]
    counts = np.bincount(group[whole], minlength=len(data) + 2)
    twice = np.flatnonzero(whole & (counts[group] > 1))
    first, last = _joined(twice, owner[twice])
    spans = (owner[first], first - starts[owner[first]], last + LENGTH - starts[owner[last]], np.zeros(len(first), np.int64))
    many = shard["shards"].to_numpy() > 1
    open_ = np.flatnonzero(whole & many[owner]) if many.any() else np.zeros(0, np.int64)
    at = open_ - starts[owner[open_]]
    hashes = _rolled(data, LENGTH)[open_].view(np.int64) if len(open_) else open_
    columns = [np.concatenate(c) for c in zip(spans, (owner[open_], at, at + LENGTH, hashes))]
    texts = shard.select(["anchor", "text_hash"]).take(pa.array(columns[0]))
    merge = pa.array(np.repeat([False, True], [len(first), len(open_)]))
    return pa.table([*texts.columns, *(pa.array(c, pa.int64()) for c in columns[1:]), merge], names=["anchor", "text_hash", "from", "to", "head", "merge"])


def _whole(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    yield np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _joined(at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of each stretch of strings that touch within one text."""
    if not len(at):
        return at, at
    new = np.concatenate([[True], (np.diff(at) > LENGTH) | (np.diff(owner) != 0)])
    return at[new], at[np.append(new[1:], True)]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(text_key, spans): the byte spans to remove from each distinct text that has any."""
    spark = docs.sparkSession
    keyed = docs.select(F.unhex(F.md5("text")).alias("text_key"), "text")
    runs = write_table(
        keyed.mapInArrow(_find_runs, "text_key binary, anchor long, text_hash long, first long, n long"), run_folder(spark, "runs")
    )
    anchors = (
        runs.groupBy("anchor").agg(F.count("*").alias("runs"), (F.min("text_hash") == F.max("text_hash")).alias("alike"))
        .where("runs > 1").drop("runs")
    )
    shared = write_table(runs.join(anchors, "anchor"), run_folder(spark, "shared-runs"))

    # Runs that share an anchor but not their text: one example of each text.
    texts = (
        shared.where("NOT alike").groupBy("anchor", "text_hash")
        .agg(F.count("*").alias("times"), F.min(F.struct("text_key", "first", "n")).alias("one"))
    )
    texts = write_table(texts, run_folder(spark, "run-texts"))
    many = texts.groupBy("anchor").agg(F.ceil(F.count("*") / TEXTS_PER_ANCHOR).alias("shards"))
    wanted = texts.groupBy("one.text_key").agg(
        F.collect_list(F.struct("anchor", "text_hash", F.col("one.first").alias("first"), F.col("one.n").alias("n"))).alias("parts")
    )
    part = F.substring(F.col("data"), F.col("p.first").cast("int") + 1, F.col("p.n").cast("int") + LENGTH - 1)
    cut = (
        keyed.join(wanted, "text_key").dropDuplicates(["text_key"])
        .select(F.col("text").cast("binary").alias("data"), F.explode("parts").alias("p"))
        .select("p.anchor", "p.text_hash", part.alias("bytes"))
        .join(many, "anchor")
    )
    cut = write_table(cut, run_folder(spark, "edge-texts"))
    n_shards = (cut.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]) // SHARD_BYTES + 1
    salt = F.pmod(F.xxhash64("text_hash"), F.col("shards"))
    found = (
        cut.withColumn("shard", F.pmod(F.xxhash64("anchor", salt), F.lit(n_shards)))
        .groupBy("shard").applyInArrow(_search_shard, "anchor long, text_hash long, from long, to long, head long, merge boolean")
    )
    found = write_table(found, run_folder(spark, "edge-spans"))
    heads = found.where("merge").groupBy("anchor", "head").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    inner = found.where("NOT merge").select("anchor", "text_hash", "from", "to").union(
        found.where("merge").join(heads, ["anchor", "head"]).select("anchor", "text_hash", "from", "to")
    )

    full = F.struct(F.col("first").alias("from"), (F.col("first") + F.col("n") + LENGTH - 1).alias("to"))
    repeated = texts.where("times > 1").select("anchor", "text_hash")
    spans = (
        shared.where("alike").select("text_key", full.alias("span"))
        .union(shared.where("NOT alike").join(repeated, ["anchor", "text_hash"]).select("text_key", full.alias("span")))
        .union(
            shared.where("NOT alike").join(inner, ["anchor", "text_hash"])
            .select("text_key", F.struct((F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to")))
        )
    )
    return spans.groupBy("text_key").agg(F.collect_set("span").alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text: (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept).

    Texts are UTF-8 bytes; a null text is empty.  Strings never cross texts,
    overlapping ones count, and all are judged on the input.  Both of two equal
    texts of ``LENGTH`` bytes or more go entirely.  ``kept`` is binary, since a
    cut can split a character.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                kept, end, n = [], 0, 0
                for start, stop in sorted((s["from"], s["to"]) for s in spans.as_py() or ()):
                    if start > end or not n:
                        kept.append(data[end:start])
                        n += 1
                    end = max(end, stop)
                kept.append(data[end:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), n, hashlib.sha256(left).hexdigest(), left))
            columns = zip([pa.int64()] * 3 + [pa.string(), pa.binary()], zip(*rows)) if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for t, c in columns)], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.unhex(F.md5("text")).alias("text_key"))
    return keyed.join(repeated_spans(docs), "text_key", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)

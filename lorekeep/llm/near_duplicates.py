"""Near-duplicate documents by MinHash signatures in an inverted index.

Each distinct shingle set gets a signature of ``COORDINATES`` minimum hashes,
posted under its (coordinate, value) pairs.  Two sets are candidates when
enough coordinates collide.  Collisions are counted without walking all lists:

* Prefix: with values ordered from rare to common, two signatures that agree
  in ``MATCHES`` coordinates must meet in the leading part of both, so only
  that part is posted, which leaves out the very common values.
* Skip: each set is first compared with the head of each of its lists only.
  What that links forms components, and lists whose members all lie in one
  component are skipped.  In the others, only members of different components
  are compared, so a large group of copies never forms all its pairs.

Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.batches import pieces
from lorekeep.llm.components import components
from lorekeep.llm.text_bytes import shingle_hashes, text_blocks, word_hashes
from lorekeep.llm.words import on_documents
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 48
# A pair at 75 % similarity agrees in 36 coordinates on average; in fewer than 24 about once in 30,000.
MATCHES = 24
HEADS_TRIED = 5
# A long list is compared in squares of about this many sets a side, fewer if their shingles take more bytes than this.
SIDE = 1000
SIDE_BYTES = 64 << 20

_FACTORS = np.random.default_rng(5).integers(1, 2**62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _set_id(own: np.ndarray) -> bytes:
    """16 bytes that tell a sorted shingle set from all others."""
    import hashlib

    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 1):
        n, ids, signatures = [], [], []
        for texts in text_blocks(batch.column(1)):
            hashes, starts = shingle_hashes(word_hashes(texts, fold_case=True), SHINGLE_WORDS)
            full = np.flatnonzero(np.diff(starts))
            least = np.empty((len(full), COORDINATES), np.int32)
            for k, factor in enumerate(_FACTORS if len(full) else ()):
                least[:, k] = (np.minimum.reduceat(hashes * factor, starts[:-1][full]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            row = dict(zip(full.tolist(), least))
            for i in range(len(starts) - 1):
                own = np.unique(hashes[starts[i] : starts[i + 1]])
                n.append(len(own))
                ids.append(_set_id(own) if len(own) else None)
                signatures.append(row.get(i))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))],
            names=["key", "n_shingles", "set_id", "signature"],
        )


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, signature) of every whole text.

    Texts without words have no set: null ``set_id``, 0 shingles.
    """
    keyed = docs.select(F.struct("doc_id", F.md5("text").alias("text_key")).alias("key"), F.col("text"))
    schema = f"key struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, text_key: string>, n_shingles long, set_id binary, signature array<int>"
    return keyed.mapInArrow(_signatures, schema).select("key.*", "n_shingles", "set_id", "signature")


def _matches(a: str, b: str) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def _near_size(a: str, b: str) -> str:
    """Whether sets of these sizes can be similar enough: the union is at least the larger."""
    return f"100 * least({a}, {b}) >= {SIMILAR_PERCENT} * greatest({a}, {b})"


def posting_lists(sets: DataFrame) -> DataFrame:
    """(coordinate, value, set_id, posted, n_shingles, signature): the rare-first prefix of every signature.

    Values that a single set has are not posted, though they take their
    places in the order.
    """
    posted = sets.select("set_id", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    ordered = F.sort_array(F.collect_list(F.struct("n", "coordinate", "value")))
    return (
        posted.join(shared, ["coordinate", "value"])
        .groupBy("set_id").agg(ordered.alias("order"))
        .where(F.size("order") >= MATCHES)
        .select("set_id", F.slice("order", F.lit(1), F.size("order") - MATCHES + 1).alias("entries"))
        .select("set_id", F.col("entries.coordinate").alias("posted"), F.explode("entries").alias("entry"))
        .select("entry.coordinate", "entry.value", "set_id", "posted")
        .join(sets.select("set_id", "n_shingles", "signature"), "set_id")
    )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, shingles of a, shingles of b) to the pairs (a, b) similar enough."""
    for batch in batches:
        pairs = zip(*([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(k)] for k in (2, 3)))
        yield batch.filter(pa.array([_similar(a, b) for a, b in pairs], pa.bool_())).select([0, 1])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 1):
        sets = []
        for texts in text_blocks(batch.column(1)):
            hashes, starts = shingle_hashes(word_hashes(texts, fold_case=True), SHINGLE_WORDS)
            sets += [np.unique(hashes[i:j]).tobytes() for i, j in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["set_id", "shingles"])


def full_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_id, shingles) of the sets in ``wanted``, from one text of each."""
    keyed = sets.join(wanted.select("set_id").distinct(), "set_id").select(
        "set_id", F.col("doc_id").alias("of"), F.col("text_key").alias("with_text")
    )
    texts = docs.join(keyed, F.expr("doc_id <=> of AND md5(text) = with_text")).dropDuplicates(["set_id"])
    full = texts.select("set_id", "text").mapInArrow(_shingles, "set_id binary, shingles binary")
    return write_table(full, run_folder(docs.sparkSession, "shingle-sets"))


def _link_square(square: pa.Table) -> pa.Table:
    """Links between different components within one square of a posting list.

    A pair is compared in the first list that both are posted in, and not at
    all once links found here have joined its components.
    """
    side, one_side = square["side"].to_numpy(), square["i"][0].as_py() == square["j"][0].as_py()
    coordinate = square["coordinate"][0].as_py()
    signature = np.stack(square["signature"].to_pylist()).astype(np.int32)
    posted = np.zeros(signature.shape, bool)
    for row, own in zip(posted, square["posted"].to_pylist()):
        row[own] = True
    labels = np.unique(np.array(square["component"].to_pylist(), object), return_inverse=True)[1]
    size = square["n_shingles"].to_numpy()
    shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in square["shingles"]]
    joined = list(range(labels.max() + 1))

    def root(x: int) -> int:
        while joined[x] != x:
            joined[x] = x = joined[joined[x]]
        return x

    links = []
    for i in range(len(size) - 1):
        rest = slice(i + 1, None)
        same = signature[rest] == signature[i]
        near = 100 * np.minimum(size[rest], size[i]) >= SIMILAR_PERCENT * np.maximum(size[rest], size[i])
        near &= (labels[rest] != labels[i]) & (same.sum(axis=1) >= MATCHES)
        near &= ~(same & posted[rest] & posted[i])[:, :coordinate].any(axis=1)
        if not one_side:
            near &= side[rest] != side[i]
        for j in np.flatnonzero(near) + i + 1:
            a, b = root(labels[i]), root(labels[j])
            if a != b and _similar(shingles[i], shingles[j]):
                joined[a] = b
                links.append((i, int(j)))
    ids = square["set_id"].combine_chunks()
    return pa.table({n: ids.take(pa.array([link[k] for link in links], pa.int64())) for k, n in enumerate("ab")})


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILAR_PERCENT * (len(a) + len(b) - both)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Documents are linked when their sets of five-word shingles share at least
    75 % of their union; a component is what links reach, known by its least
    doc_id, whose document is kept.  Texts without words link with nothing.
    Rows that repeat an id are documents of their own: different texts under one
    id link only if they are alike.  A null id is its own group unless linked,
    and never names one that has other ids.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    rows = write_table(shingle_sets(docs), run_folder(spark, "signatures"))
    one = F.min_by(F.struct("doc_id", "text_key", "n_shingles", "signature"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    sets = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(one.alias("one")).select("set_id", "one.*")
    sets = write_table(sets, run_folder(spark, "distinct-sets"))
    lists = write_table(posting_lists(sets), run_folder(spark, "posting-lists"))

    heads = lists.groupBy("coordinate", "value").agg(F.min_by(F.struct("set_id", "n_shingles", "signature"), F.xxhash64("set_id", "coordinate", "value")).alias("head"))
    tried = (
        lists.join(heads, ["coordinate", "value"])
        .where("set_id != head.set_id").where(_near_size("n_shingles", "head.n_shingles"))
        .select(F.col("set_id").alias("a"), F.col("head.set_id").alias("b"), _matches("signature", "head.signature").alias("n"))
        .where(F.col("n") >= MATCHES).distinct()
        .groupBy("a").agg(F.slice(F.sort_array(F.collect_set(F.struct("n", "b")), asc=False), 1, HEADS_TRIED).alias("best"))
        .select("a", F.explode("best.b").alias("b"))
    )
    tried = write_table(tried, run_folder(spark, "head-pairs"))
    ends = tried.select(F.col("a").alias("set_id")).union(tried.select("b"))
    full = full_sets(ends, sets, docs)
    pairs = tried.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b").select("a", "b", "of_a", "of_b")
    links = write_table(pairs.mapInArrow(_confirm, "a binary, b binary"), run_folder(spark, "head-links"))
    first = components(links)

    labelled = lists.join(first.toDF("set_id", "component"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    split = (
        labelled.groupBy("coordinate", "value", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
        .groupBy("coordinate", "value")
        .agg(F.count("*").alias("parts"), F.ceil(F.greatest(F.sum("n") / SIDE, 8 * F.sum("shingles") / SIDE_BYTES)).alias("sides"))
        .where("parts > 1").drop("parts")
    )
    mixed = write_table(labelled.join(split, ["coordinate", "value"]), run_folder(spark, "mixed-lists"))
    squares = (
        mixed.join(full_sets(mixed, sets, docs), "set_id")
        .withColumn("side", F.pmod(F.xxhash64("set_id"), F.col("sides")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
        .withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")})
        .drop("other", "sides")
    )
    further = squares.groupBy("coordinate", "value", "i", "j").applyInArrow(_link_square, "a binary, b binary")
    links = links.union(write_table(further, run_folder(spark, "further-links")))

    groups = components(links)
    named = rows.join(groups.toDF("set_id", "group"), "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    least = named.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return named.join(least, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key"
    )


@on_documents
def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: that of the least doc_id.

    Of rows that repeat the least id, one stays.  Texts without words are
    groups of their own.
    """
    kept = (
        duplicate_groups(docs).where("kept").groupBy(F.col("component_id").alias("kept_id"))
        .agg(F.min_by("text_key", F.struct(F.col("text_key").isNull(), "text_key")).alias("kept_text"))
    )
    text_key = F.md5("text")
    return (
        docs.withColumn("_text_key", text_key)
        .join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & F.col("_text_key").eqNullSafe(F.col("kept_text")), "left_semi")
        .dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)
    )

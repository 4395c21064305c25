"""Mixing sources to target weights.

A source's documents, laid end to end, form a stream of words cut into
fixed-length blocks.  The mix has as many slots as the sources' targets have
blocks.  Slots are dealt to output shards at random, so the source counts of a
shard are a multinomial draw, taken without replacement from the whole
allotment: the totals of the sources are then exact.  A source's slots are
mapped to its blocks by a pseudorandom permutation of the block indexes, and
joined with the blocks by index.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.words import computed, spaced_words, word_count
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

BLOCK_WORDS = 256
SLOTS_PER_SHARD = 4096
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5  # words of the mix against words of all documents
MOST_REPEATS = 2  # no source gives more than this many times its words
ROWS_PER_BUCKET = 10_000
SLOTS_PER_ROW = 4096  # slots generated from one row
SHUFFLE_ROUNDS = 16


def permuted(i: Column, n: Column, key: Column, invert: bool = False) -> Column:
    """Where a pseudorandom permutation of 0..n-1, chosen by ``key``, sends ``i``.

    A swap-or-not shuffle: each round pairs every index with a partner and
    swaps the pair or not by a hash bit, so each round undoes itself and the
    inverse is the same rounds backwards.
    """
    rounds = list(range(SHUFFLE_ROUNDS))

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        return F.when(F.xxhash64(key, r, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, reversed(rounds) if invert else rounds)), i.cast("long"), swap)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source of (source, source_size), with its number ``nth``.

    Weights repeat over the sources in code point order, null last.  A source
    whose share exceeds its cap gets the cap, and the excess is shared by
    weight among the others until none exceeds its own.  The windows run over
    one row per source.
    """
    everything = Window.partitionBy()
    # Sources reach their caps in the order of cap per weight.
    reached_before = Window.orderBy("cap_per_weight", "nth").rowsBetween(Window.unboundedPreceding, -1)

    def total(column: Column | str, over=everything) -> Column:
        return F.coalesce(F.sum(column).over(over), F.lit(0.0))

    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, WEIGHTS))
    return (
        sizes.withColumn("nth", nth)
        .withColumn("weight", F.get(weights, F.col("nth") % len(WEIGHTS)).cast("double"))
        .withColumn("cap", MOST_REPEATS * F.col("source_size").cast("double"))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("words", TOTAL_SHARE * total("source_size"))
        .withColumn(
            "level",
            (F.col("words") - total("cap", reached_before)) / (total("weight") - total("weight", reached_before)),
        )
        .withColumn("capped", F.col("level") >= F.col("cap_per_weight"))
        .withColumn("open_words", F.col("words") - total(F.when(F.col("capped"), F.col("cap"))))
        .withColumn("open_weight", total(F.when(~F.col("capped"), F.col("weight"))))
        .withColumn(
            "target",
            F.when(F.col("capped"), F.col("cap")).otherwise(
                F.col("open_words") * F.try_divide(F.col("weight"), F.col("open_weight"))
            ),
        )
        .select("nth", "source", "source_size", "target")
    )


def lay_out(docs: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Documents with their offset in their source's stream of words; the sources.

    Rows of a source are dealt to buckets by hash; words are summed over
    buckets and then within each, so no task sorts a whole source.
    """
    spark = docs.sparkSession
    size = word_count("text").alias("size")
    sized = write_table(
        docs.select("doc_id", "source", size, F.xxhash64("text").alias("text_hash"), *keep),
        run_folder(spark, "mixing-sizes"),
    )
    buckets = sized.count() // ROWS_PER_BUCKET + 1
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)))
    sums = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = write_table(
        source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size"))),
        run_folder(spark, "mixing-sources"),
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start"))
    within = (
        Window.partitionBy("source", "bucket").orderBy("doc_id", "text_hash")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    laid = (
        sized.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .alias("d")
        .join(starts.alias("b"), F.expr("d.source <=> b.source AND d.bucket = b.bucket"))
        .join(sources.alias("s"), F.expr("d.source <=> s.source"))
        .select(
            "d.doc_id", "d.source", "size", "source_size", "target", "nth",
            (F.col("offset") + F.col("bucket_start")).alias("offset"), *[f"d.{c}" for c in keep],
        )
    )
    return laid, sources


def draw_slots(sources: DataFrame) -> DataFrame:
    """The slots of the mix: output ``shard`` and ``slot``, the source's ``nth``, its ``block``
    and the ``words`` taken from that block's start.

    A target is met by whole passes over the source and one partial pass; the
    last slot of the partial pass takes only the words still missing.
    """
    size, blocks = F.col("source_size"), F.col("blocks")
    plan = computed(
        sources.where("source_size > 0")
        .withColumn("blocks", F.ceil(size / BLOCK_WORDS))
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn("passes", F.floor(F.col("wanted") / size))
        .withColumn("rest", F.col("wanted") - F.col("passes") * size)
        # One block more than the rest fills, as the short last block may be among them.
        .withColumn("slots", F.col("passes") * blocks + F.least(blocks, F.ceil(F.col("rest") / BLOCK_WORDS) + 1))
        .withColumn("short", blocks * BLOCK_WORDS - size)
        .withColumn("first", F.coalesce(F.sum("slots").over(
            Window.orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())),
        short_at=permuted(blocks - 1, blocks, F.xxhash64("nth", "passes"), invert=True),
    )
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW))))
    lo = F.col("run") * SLOTS_PER_ROW
    # With their number given, partitions of few rows aren't merged: each row becomes thousands.
    partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    i = runs.repartition(partitions, "nth", "run").withColumn(
        "i", F.explode(F.sequence(lo, F.least(F.col("slots"), lo + SLOTS_PER_ROW) - 1))
    )
    place, turn = F.col("i") % blocks, F.floor(F.col("i") / blocks)
    drawn = (
        computed(i.withColumn("turn", turn), block=permuted(place, blocks, F.xxhash64("nth", "turn")))
        .withColumn("length", F.lit(BLOCK_WORDS) - F.when(F.col("block") == blocks - 1, F.col("short")).otherwise(0))
        .withColumn("before", place * BLOCK_WORDS - F.when(F.col("short_at") < place, F.col("short")).otherwise(0))
        .withColumn(
            "words",
            F.when(F.col("turn") < F.col("passes"), F.col("length"))
            .otherwise(F.least(F.col("length"), F.col("rest") - F.col("before"))),
        )
        .where("words > 0")
        .withColumn("at", permuted(F.col("first") + F.col("i"), F.col("all_slots"), F.lit("slots")))
    )
    return drawn.select(
        F.floor(F.col("at") / SLOTS_PER_SHARD).alias("shard"), (F.col("at") % SLOTS_PER_SHARD).alias("slot"),
        "nth", "turn", "block", "words",
    )


def mixture(laid: DataFrame, sources: DataFrame) -> DataFrame:
    """What each slot takes: words ``from_word`` to ``to_word`` (exclusive) of one document.

    A document is known by its source's ``nth`` and its ``offset`` there.
    """
    end = F.col("offset") + F.col("size")
    parts = laid.where("size > 0").select(
        "nth", "offset", "size",
        F.explode(F.sequence(F.floor(F.col("offset") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"),
    )
    start = F.col("block") * BLOCK_WORDS
    # The slots grow with the corpus, but look as small as the sources they are generated from.
    return (
        parts.hint("merge").join(draw_slots(sources), ["nth", "block"])
        .withColumn("from_word", F.greatest(start - F.col("offset"), F.lit(0)))
        .withColumn("to_word", F.least(start + F.col("words") - F.col("offset"), F.col("size")))
        .where("to_word > from_word")
        .select("shard", "slot", "nth", "offset", "turn", "from_word", "to_word")
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target.

    Documents without words are listed and take nothing; repeated rows are
    documents of their own; a null source is a source.  Reruns agree.
    """
    laid, sources = lay_out(docs)
    taken = mixture(laid, sources).groupBy("nth", "offset").agg(F.sum(F.expr("to_word - from_word")).alias("taken"))
    return (
        laid.alias("d")
        .join(taken.alias("t"), F.expr("d.nth = t.nth AND d.offset = t.offset AND d.size > 0"), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: documents with the words taken from them, in the columns of ``docs``.

    A document that a pass over its source takes whole keeps its text as it is.
    Of one taken in part, each unbroken run of taken words is a row of its own,
    with the white space that the document has between and after them.
    """
    flat = {c: f"column{k}" for k, c in enumerate(docs.columns)}  # whatever the columns of `docs` are called
    rows = docs.toDF(*flat.values())
    key = F.struct(*[F.xxhash64(F.lit(seed), *flat.values()).alias(f"hash{seed}") for seed in (1, 2)])
    rows = rows.withColumn("key", key)
    laid, sources = lay_out(rows.select(*[F.col(flat[c]).alias(c) for c in ("doc_id", "source", "text")], "key"), keep=("key",))
    spans = F.sort_array(F.collect_list(F.struct("from_word", "to_word")))
    taken = (
        mixture(laid.select("nth", "offset", "size"), sources)
        .groupBy("nth", "offset", "turn")
        .agg(spans.alias("spans"), F.sum(F.expr("to_word - from_word")).alias("taken"))
    )
    # A run starts where the span before ends earlier, and ends where the next one starts later.
    starts = F.filter("spans", lambda s, i: (i == 0) | (F.get("spans", i - 1).to_word != s.from_word))
    ends = F.filter("spans", lambda s, i: (i == F.size("spans") - 1) | (F.get("spans", i + 1).from_word != s.to_word))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(a.from_word, b.to_word))
    parts = F.transform(
        runs, lambda r: F.array_join(F.slice("all_words", r.from_word + 1, r.to_word - r.from_word), "")
    )
    partial = F.col("taken") < F.col("size")
    takes = laid.alias("d").where("size > 0").join(taken.alias("t"), F.expr("d.nth = t.nth AND d.offset = t.offset"))
    # Only here do the texts move: equal rows once, to all that is taken from them.
    joined = rows.dropDuplicates(["key"]).join(takes.select("key", "size", "taken", "spans"), "key").drop("key")
    whole = flat["text"]
    mixed = computed(joined, all_words=F.when(partial, spaced_words(whole))).select(
        *flat.values(), F.explode(F.when(partial, parts).otherwise(F.array(whole))).alias("text")
    )
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return mixed.select(
        *[changed.get(c, F.col(name)).cast(docs.schema[c].dataType).alias(c) for c, name in flat.items()]
    )

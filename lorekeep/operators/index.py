"""Spell-to-creature index over scraped creature records.

Postings are kept in pair form ``(spell, creature)`` as long as possible:
a few spells are cast by a large share of all creatures, and pairs spread
evenly over tasks where one list per spell would not.  Lists are built only
at the end, after deduplication has been combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.operators.order import top_k

SPELL_COLOUR = (0, 255, 0, 0)
CREATURE_COLOUR = (255, 0, 0, 0)
# Sketch size for distinct counts: 2^14 HLL buckets, about 0.8% standard error.
HLL_LG_K = 14
# Spells per bucket of one creature when pairing its spells: larger creatures are split.
PAIR_CHUNK = 1_000
# Spell pairs that one task forms or counts.
PAIRS_A_TASK = 1_000_000
# A spell's pairs are counted in this many parts: rows sent together then repeat one name, which compresses well.
PARTNER_BUCKETS = 16


def explode_postings(records: DataFrame, item: str = "spells", key: str = "name") -> DataFrame:
    """One ``(spell, creature)`` row per listed spell of each record.

    Records with a null or empty name or list are skipped, and so are null or
    empty elements.  Strings are kept exactly; repeats stay (a multiset).
    """
    kept = records.filter(F.col(key).isNotNull() & (F.col(key) != "") & (F.size(item) > 0))
    return (
        kept.select(F.explode(item).alias("spell"), F.col(key).alias("creature"))
        .filter(F.col("spell").isNotNull() & (F.col("spell") != ""))
    )


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(a, b).distinct()


def inverted_index(postings: DataFrame) -> DataFrame:
    """``(spell, creatures, n_creatures)``: sorted distinct creature names per spell."""
    return (
        postings.groupBy("spell")
        .agg(F.sort_array(F.collect_set("creature")).alias("creatures"))
        .select("spell", "creatures", F.size("creatures").cast("bigint").alias("n_creatures"))
    )


def graph_edges(postings: DataFrame) -> DataFrame:
    """Directed ``(source, target)`` spell → creature edges, each distinct pair once."""
    return postings.select(F.col("spell").alias("source"), F.col("creature").alias("target")).distinct()


def index_edges(index: DataFrame) -> DataFrame:
    """The edges of an index table ``(spell, creatures)``."""
    return index.select(F.col("spell").alias("source"), F.explode("creatures").alias("target")).distinct()


def graph_vertices(spells: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, kind, r, g, b, a)`` of the coloured graph of ``spells`` (spell) and ``edges``.

    Index rows are written in spell order, each spell before its creatures,
    and a name that is both a spell and a creature keeps its last write.  The
    last write of a creature name is in the greatest spell row listing it; a
    spell name's own write is later than that only when the name sorts after
    that row's spell.  So the colour is decided by one aggregate per name,
    without ordering the whole graph.
    """
    spells = spells.select(F.col("spell").alias("id")).distinct().withColumn("is_spell", F.lit(True))
    last_row = edges.groupBy(F.col("target").alias("id")).agg(F.max("source").alias("last_row"))
    v = spells.join(last_row, "id", "full_outer")
    spell_last = F.col("is_spell").isNotNull() & (F.col("last_row").isNull() | (F.col("id") > F.col("last_row")))

    def colour(i):
        return F.when(spell_last, SPELL_COLOUR[i]).otherwise(CREATURE_COLOUR[i])

    return v.select(
        "id",
        F.when(spell_last, "spell").otherwise("creature").alias("kind"),
        colour(0).alias("r"),
        colour(1).alias("g"),
        colour(2).alias("b"),
        colour(3).alias("a"),
    )


def vertex_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``n_edges``: edges touching the vertex, in either direction."""
    ends = edges.select(F.col("source").alias("id")).unionAll(edges.select(F.col("target").alias("id")))
    counts = ends.groupBy("id").agg(F.count("*").alias("n_edges"))
    return vertices.join(counts, "id", "left").withColumn("n_edges", F.coalesce("n_edges", F.lit(0)).cast("bigint"))


def spell_cooccurrence(edges: DataFrame) -> DataFrame:
    """``(spell_a, spell_b, n_creatures)`` for every pair of spells sharing a creature.

    Pairs are formed per creature from the distinct edges, never per spell, so
    widely cast spells make no quadratic groups.  A creature name can still be
    hot (many pages sharing one name merge): a creature with more than
    ``PAIR_CHUNK`` spells is split two ways, each side's spells hashed into
    ``k = ceil(spells / PAIR_CHUNK)`` buckets and the join keyed on
    ``(creature, bucket of spell_a, bucket of spell_b)``, so every join group
    holds at most about ``PAIR_CHUNK ** 2`` candidate pairs and the hot
    creature's work spreads over ``k * k`` tasks.  Other creatures keep
    ``k = 1``.  The hot-creature table has at most ``edges / PAIR_CHUNK`` rows;
    it is joined normally, so adaptive execution broadcasts it only once its
    measured size is small.  The output itself holds every co-occurring pair.

    Few edges make many pairs, so the number of tasks follows the pairs, which
    are summed up first: a task's memory then stays the same for any table.
    """
    e = edges.select(F.col("target").alias("c"), F.col("source").alias("spell"))
    sizes = e.groupBy("c").agg(F.count("*").alias("n"))
    pairs = sizes.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    # Smaller jobs still use all cores.
    cores = edges.sparkSession.sparkContext.defaultParallelism
    tasks = 1 + max(pairs // PAIRS_A_TASK, min(cores - 1, 20 * pairs // PAIRS_A_TASK))
    hot = (
        sizes.filter(F.col("n") > PAIR_CHUNK)
        .select("c", F.ceil(F.col("n") / PAIR_CHUNK).cast("int").alias("k"))
    )
    e = e.join(hot, "c", "left").select("c", "spell", F.coalesce("k", F.lit(1)).alias("k"))
    bucket = F.pmod(F.xxhash64("spell"), F.col("k")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("k") - 1))
    a = e.select("c", bucket.alias("i"), every.alias("j"), F.col("spell").alias("spell_a"))
    b = e.select("c", every.alias("i"), bucket.alias("j"), F.col("spell").alias("spell_b"))
    return (
        a.repartition(tasks, "c", "i", "j").join(b.repartition(tasks, "c", "i", "j"), ["c", "i", "j"])
        .filter(F.col("spell_a") < F.col("spell_b"))
        .select("spell_a", F.pmod(F.xxhash64("spell_b"), F.lit(PARTNER_BUCKETS)).cast("int").alias("part"), "spell_b")
        .repartition(tasks, "spell_a", "part")
        .groupBy("spell_a", "part", "spell_b")
        .agg(F.count("*").alias("n_creatures"))
        .drop("part")
    )


def spell_popularity_topk(postings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` spells with the most distinct creatures (ties by spell), counted without listing them."""
    counts = postings.distinct().groupBy("spell").agg(F.count("*").alias("n_creatures"))
    out = top_k(counts, [F.desc("n_creatures"), F.asc("spell")], k)
    return out.select(F.col("position").cast("int").alias("position"), "spell", "n_creatures")


def creature_name_collisions(records: DataFrame) -> DataFrame:
    """``(name, n_links, links)`` for non-empty names held by two or more links."""
    named = records.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    return (
        named.groupBy("name")
        .agg(F.sort_array(F.collect_set("link")).alias("links"))
        .select("name", F.size("links").cast("bigint").alias("n_links"), "links")
        .filter(F.col("n_links") >= 2)
    )


def approx_creatures_per_spell(postings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(spell, approx_creatures)``: HLL sketch estimate of distinct creatures per spell.

    Sketches merge map-side, so a spell held by millions of postings costs one
    small sketch per task instead of a shuffle of all its distinct names.
    """
    return postings.groupBy("spell").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("creature", lg_k)).cast("double").alias("approx_creatures")
    )


def approx_top_spells(postings: DataFrame, share: float = 0.01) -> DataFrame:
    """``(spell, approx_count)`` of the spells holding at least ``share`` of all postings.

    Counts are combined map-side (one partial count per spell per task), which
    is already the cheapest plan and is exact; the threshold needs the total,
    computed by a one-row aggregate first.
    """
    counts = postings.groupBy("spell").agg(F.count("*").alias("c"))
    total = postings.agg(F.count("*")).first()[0]
    return counts.filter(F.col("c") >= F.lit(share * total)).select(
        "spell", F.col("c").cast("double").alias("approx_count")
    )


def spell_count_quantiles(edges: DataFrame, per_mille: tuple[int, ...] = (500, 900, 990, 999, 1000)) -> DataFrame:
    """``(q, n_spells)``: the least count that at least a share ``q`` of all creatures don't exceed.

    Creatures are first counted by their number of spells.  That histogram has
    one row per number that occurs, so running totals over it need no sort of
    all creatures.  Shares are in thousandths, which keeps them exact.
    """
    sizes = edges.groupBy("target").agg(F.count("*").alias("n_spells")).groupBy("n_spells").agg(F.count("*").alias("n"))
    up_to = Window.orderBy("n_spells").rowsBetween(Window.unboundedPreceding, 0)
    totals = sizes.select("n_spells", F.sum("n").over(up_to).alias("up_to"), F.sum("n").over(Window.partitionBy()).alias("n"))
    return (
        totals.withColumn("q", F.explode(F.array(*map(F.lit, per_mille)))).where("1000 * up_to >= q * n")
        .groupBy("q").agg(F.min("n_spells").alias("n_spells")).select((F.col("q") / 1000).alias("q"), "n_spells")
    )

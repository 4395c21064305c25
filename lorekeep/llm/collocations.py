"""Collocations: phrases whose words occur together more than their own counts explain.

Every task counts the word runs of its texts in a HAT-trie, which spills whole
subtrees as sorted runs when it is full.  The runs are dealt by the first two
words of a phrase and merged, so a phrase and all its continuations meet in one
partition.  Only phrases that are frequent enough go on to be scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.phrase_trie import END, MOST_ENTRIES, PhraseTrie
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

LEAST_COUNT = 10
COVERED_PERCENT = 50  # share of a phrase's occurrences inside a longer one that makes it redundant
PHRASES = 2000
BUCKETS = 64
NO_LANGUAGE = "und"

# Lower-case A-Z; all marks that end a piece of text become one.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\x0a\x0b\x0c\x0d", b"abcdefghijklmnopqrstuvwxyz" + 9 * END)
_RUNS = "lang string, pair string, third string, n long"
TEXT_BYTES = 8_000_000  # texts split into words at a time; only a longer text takes more


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """The words of all texts, with a mark after each piece."""
    block, size = [], 0
    for text in texts:
        plain = text.as_buffer().to_pybytes().translate(_PLAIN)
        block.append(plain.replace(END, b" . "))
        size += len(plain)
        if size > TEXT_BYTES:
            yield _words(block)
            block, size = [], 0
    yield _words(block)


def _words(texts: list[bytes]) -> pa.Array:
    joined = pa.array([b" . ".join([*texts, b""])], pa.large_binary()).cast(pa.large_string())
    words = pc.ascii_split_whitespace(joined).flatten().cast(pa.large_binary())
    return words.filter(pc.greater(pc.binary_length(words), 0))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tries: dict[str, PhraseTrie] = {}

    def runs(lang: str, tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            yield from table.add_column(0, "lang", pa.array([lang] * len(table), pa.string())).to_batches(100_000)

    for batch in batches:
        batch = batch.filter(batch.column(1).is_valid())
        for lang in batch.column(0).unique().to_pylist():
            own = batch.column(1).filter(pc.equal(batch.column(0), lang))
            for words in _blocks(own):
                yield from runs(lang, tries.setdefault(lang, PhraseTrie()).add(words))
            # All languages together hold about as much as one may.
            while sum(map(len, tries.values())) > MOST_ENTRIES:
                fullest = max(tries, key=lambda lang: len(tries[lang]))
                yield from runs(fullest, tries.pop(fullest).rest())
    for lang, trie in tries.items():
        yield from runs(lang, trie.rest())


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all words and phrases that occur ``LEAST_COUNT`` times; (lang, n) of all words.

    ``phrase`` lists its words.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    pair = Window.partitionBy("lang", "pair")
    single, often = "instr(pair, ' ') = 0", f"n >= {LEAST_COUNT}"
    # Most pairs are rare and leave before their continuations are merged.
    runs = (
        texts.mapInArrow(_count, _RUNS).repartition("lang", "pair")
        .withColumn("pair_n", F.sum("n").over(pair)).where(f"{single} OR pair_n >= {LEAST_COUNT}")
    )
    merged = runs.groupBy("lang", "pair", "pair_n", "third").agg(F.sum("n").alias("n"))
    kept = write_table(
        merged.withColumn("leads", F.col("third") == F.min("third").over(pair)).where(f"leads OR {often}"),
        run_folder(docs.sparkSession, "phrases"),
    )
    words = F.split("pair", " ")
    phrases = (
        kept.where(f"leads AND pair_n >= {LEAST_COUNT}").select("lang", words.alias("phrase"), F.col("pair_n").alias("n"))
        .union(kept.where(f"third != '' AND {often}").select("lang", F.array_append(words, F.col("third")), "n"))
    )
    return phrases, kept.where(single).groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, most: int = PHRASES) -> DataFrame:
    """The ``most`` strongest phrases of two or three words of each language.

    A phrase that occurs ``a`` times scores a million times ``a * a / (l * r)``,
    rounded down, where ``l`` and ``r`` count its two parts, cut where that is
    least.  Phrases found mostly inside one longer frequent phrase are left
    out.  Returns lang, rank, phrase, a, l, r, n (all words of the language)
    and score; ties go to the more frequent phrase, then to the first by bytes.
    A null language is ``und``; null and empty texts have no words; repeated
    rows count each time; other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs)
    long = phrases.where("size(phrase) > 1").withColumnRenamed("n", "a")
    inside = (
        long.where("size(phrase) > 2")
        .select("lang", F.col("a").alias("longer"), F.explode(F.array(F.slice("phrase", 1, 2), F.slice("phrase", 2, 2))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    candidates = long.join(inside, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR 100 * longer < {COVERED_PERCENT} * a"
    )
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k")).select(
        "*", F.expr("slice(phrase, 1, k)").alias("left"), F.expr("slice(phrase, k + 1, size(phrase))").alias("right")
    )
    # Decimals of 14 digits keep all products exact within the 38 digits there are.
    exact = {x: f"cast({x} AS decimal(14, 0))" for x in "alr"}
    score = F.expr(f"(cast(1000000 AS decimal(7, 0)) * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    scored = (
        cuts.join(phrases.toDF("lang", "left", "l"), ["lang", "left"]).join(phrases.toDF("lang", "right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each bucket first, so no task ranks all phrases of a language.
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))
    ranked = scored.withColumn("bucket", bucket)
    for keys in (["lang", "bucket"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

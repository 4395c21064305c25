"""Heuristic quality rules as a short-circuit cascade.

Each rule is a cheap condition on a document that marks it as junk.  The
cascade estimates, on a sample, how long a rule takes and how many documents
it rejects, and applies the rules in order of rejection per cost, so most junk
never reaches the costly ones.  The order changes the cost, not the verdict.
Only DataFrame functions are used.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.words import WORD, computed, on_documents, whole_text, words

SHINGLE = 8
SAMPLE_ROWS = 2000  # about so many rows, drawn from the whole table
SYMBOLS = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

# Rejecting conditions besides the base rule, on the columns of `text_statistics`.
RULES: Mapping[str, str] = {
    "symbols": "n_symbols > 0.4 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * size(split(text, '\\n'))",
    "shouting": "length(regexp_replace(text, '[^\\\\p{Lu}]', '')) > 0.6 * word_chars",
    "word_length": "word_chars > 40 * n_words",
}


# The base rule in parts, which can be tested apart.
BASE_RULES: Mapping[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
}


def text_statistics(docs: DataFrame, wanted: Collection[str] = STATISTICS[:5]) -> DataFrame:
    """``docs`` with counts over each whole text (null: empty), or the ``wanted`` ones of them.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``;
    ``n_dup_lines``, lines with a word equal to an earlier line;
    ``n_repeat_words``, words within windows of eight words that occur twice or
    more in the text.
    """
    last = F.size("_words") - SHINGLE
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)]))
    by_hash = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, j: F.get("_by_hash", j)["h"] == x["h"]
    repeated = F.filter("_by_hash", lambda x, j: F.coalesce(((j > 0) & same(x, j - 1)) | same(x, j + 1), F.lit(False)))
    # Words covered by windows starting at sorted places: each adds what the last did not reach.
    cover = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + SHINGLE - F.greatest(a["end"], i)).alias("n"), (i + SHINGLE).alias("end")),
        lambda a: a["n"],
    )
    lines = F.filter(F.split(whole_text("text"), "\n"), lambda line: line.rlike(WORD))
    out = docs.drop(*wanted)
    if "_words" not in docs.columns:
        out = computed(out, _words=words("text"))
    if "n_dup_lines" in wanted:
        out = computed(out, _lines=lines)
    if "n_repeat_words" in wanted:
        out = computed(out, _hashes=F.when(last >= 0, hashes))
        out = computed(out, _by_hash=F.when(F.size("_hashes") > F.size(F.array_distinct("_hashes")), by_hash))
    statistics = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole_text("text"), F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.when(F.col("_by_hash").isNotNull(), cover), F.lit(0)).cast("long"),
    }
    return computed(out, **{name: statistics[name] for name in wanted}).drop("_hashes", "_by_hash", "_lines", *{"_words"} - {*docs.columns})


def _counted_in(rule: str) -> list[str]:
    return [name for name in STATISTICS[:5] if name in rule]


@on_documents
def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, without counting what can't change a verdict.

    Rules are tested one after the other, those with the most rejections per
    second on a sample first.  Each counts only what it needs, and only in the
    documents that all rules before it left.
    """
    rules = {**BASE_RULES, **RULES}
    fraction = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    sample = computed(docs.select("text").sample(fraction, seed=3), _words=words("text")).cache()
    try:
        sample.count()
        order = rule_order({name: text_statistics(sample, _counted_in(rule)) for name, rule in rules.items()}, rules)
    finally:
        sample.unpersist()
    left = computed(docs, _words=words("text"))  # every rule needs them
    for name in order:
        missing = [c for c in _counted_in(rules[name]) if c not in left.columns]
        left = (text_statistics(left, missing) if missing else left).where(F.expr(f"NOT ({rules[name]})"))
    return left


def rule_order(samples: Mapping[str, DataFrame], rules: Mapping[str, str]) -> list[str]:
    """Rule names by documents rejected per second on each one's sample, best first."""
    worth = {}
    for name, rule in rules.items():
        rejected = samples[name].select(F.count_if(F.expr(rule)).alias("n"), F.count("*").alias("all"))
        began = time.perf_counter()
        n, everything = rejected.first()
        worth[name] = (n + 1) / (everything + 1) / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def judge(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``docs`` with their statistics, ``base_failed`` and the verdict ``kept``.

    Null and empty texts have no words and are rejected; repeated rows are
    judged alike.  Columns of ``docs`` named like a statistic are replaced.
    """
    base_failed = F.expr(" OR ".join(BASE_RULES.values()))
    judged = text_statistics(docs.drop(*STATISTICS)).withColumn("base_failed", base_failed)
    fraction = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    sample = text_statistics(docs.select("text").sample(fraction, seed=3)).cache()
    try:
        sample.count()
        order = rule_order(dict.fromkeys(rules, sample.where(~base_failed)), rules)
    finally:
        sample.unpersist()
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), False)
    return judged.withColumn("kept", verdict.otherwise(True))

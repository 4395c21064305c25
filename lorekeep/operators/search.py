"""The three spell searches, the flat spell view and match summaries.

The searches look alike but answer differently, and all three are kept:

* :func:`search_any_entry` — one and the same class entry is wizard or
  sorcerer at level 4 or below; some casting entry is the scalar ``V``; no
  casting entry is a list.  Case-sensitive.
* :func:`search_positional` — some entry is sorcerer (any case) at level 4 or
  below, and the *second* casting entry is the scalar ``v`` (any case).
* :func:`search_sql` — SQL over the flattened view: the level strings include
  ``sorcerer 0`` to ``sorcerer 4`` and the components text is exactly ``V``.

All are native array predicates (``exists``), evaluated right after the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.functions.text import lower_words, unescape_html
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table


def flatten_spells(spells: DataFrame) -> DataFrame:
    """``(doc_id, title, levels, components)``.

    ``levels`` holds ``"<class> <level>"`` for each entry with a non-empty
    class and a level; ``components`` is the second casting value as text: the
    scalar itself, or the list's compact JSON, or ``[]`` without one.
    """
    entries = F.filter("classes", lambda c: (c["class"] != "") & c["level"].isNotNull())
    levels = F.transform(entries, lambda c: F.concat(c["class"], F.lit(" "), c["level"].cast("string")))
    second = F.get(F.col("casting"), 1)
    components = (
        F.when(second.isNull(), F.lit("[]"))
        .when(second["is_list"], F.to_json(second["values"]))
        .otherwise(F.get(second["values"], 0))
    )
    return spells.select("doc_id", "title", levels.alias("levels"), components.alias("components"))


def search_any_entry(spells: DataFrame, classes=("wizard", "sorcerer"), max_level: int = 4,
                     component: str = "V") -> DataFrame:
    cls_ok = F.exists(
        "classes", lambda c: c["class"].isin(list(classes)) & c["level"].isNotNull() & (c["level"] <= max_level)
    )
    has_v = F.exists("casting", lambda e: ~e["is_list"] & (F.get(e["values"], 0) == component))
    any_list = F.exists("casting", lambda e: e["is_list"])
    cond = F.coalesce(cls_ok, F.lit(False)) & F.coalesce(has_v, F.lit(False)) & ~F.coalesce(any_list, F.lit(True))
    return spells.filter(cond)


def search_positional(spells: DataFrame, cls: str = "sorcerer", max_level: int = 4, component: str = "V") -> DataFrame:
    cls_ok = F.exists(
        "classes", lambda c: (F.lower(c["class"]) == cls.lower()) & c["level"].isNotNull() & (c["level"] <= max_level)
    )
    second = F.get(F.col("casting"), 1)
    pos_ok = (
        F.col("casting").isNotNull()
        & (F.size("casting") >= 2)
        & ~second["is_list"]
        & (F.lower(F.get(second["values"], 0)) == component.lower())
    )
    return spells.filter(F.coalesce(cls_ok, F.lit(False)) & F.coalesce(pos_ok, F.lit(False)))


SEARCH_SQL = """
SELECT doc_id, title
FROM {view}
WHERE arrays_overlap(levels, :levels) AND components = :component
"""


def search_sql(flat: DataFrame, cls: str = "sorcerer", levels=range(0, 5), component: str = "V",
               view: str | None = None) -> DataFrame:
    """Register ``flat`` as a temporary view and query it with parameterised SQL."""
    spark = flat.sparkSession
    view = view or f"flat_spells_{uuid.uuid4().hex[:8]}"
    flat.createOrReplaceTempView(view)
    wanted = F.array(*[F.lit(f"{cls} {n}") for n in levels])
    return spark.sql(SEARCH_SQL.format(view=view), args={"levels": wanted, "component": component})


def summarize_matches(df: DataFrame, col: str = "title", sep: str = " | ") -> DataFrame:
    """One row ``(n, titles)``: row count and sorted titles joined by ``sep``; ``(0, '')`` on no rows.

    Meant for result sets of reporting size: the titles become one string.
    """
    return df.agg(
        F.count("*").cast("bigint").alias("n"),
        F.array_join(F.sort_array(F.collect_list(F.coalesce(F.col(col), F.lit("")))), sep).alias("titles"),
    )


def spells_per_class_level(spells: DataFrame) -> DataFrame:
    """``(class, level, n_spells)``: distinct titles offering each class at each level."""
    e = spells.select("title", F.explode("classes").alias("c")).filter(
        (F.col("c.class") != "") & F.col("c.level").isNotNull()
    )
    return e.groupBy(F.col("c.class").alias("class"), F.col("c.level").alias("level")).agg(
        F.count_distinct("title").alias("n_spells")
    )


def spells_per_school(spells: DataFrame) -> DataFrame:
    """``(school, speciality, n_spells)`` over spell pages with a non-empty school."""
    s = spells.filter(F.col("school.value") != "")
    return s.groupBy(F.col("school.value").alias("school"), F.col("school.speciality").alias("speciality")).agg(
        F.count_distinct("url").alias("n_spells")
    )


def search_text(spells: DataFrame, searches: list[str], k: int = 10, saturation: float = 1.2, by_length: float = 0.75) -> DataFrame:
    """``(search, position, url, title, score)``: the ``k`` best spells for each search by Okapi BM25.

    ``spells`` has url, title and description (paragraphs of HTML).  A spell
    matches if its description holds any word of the search; a word counts for
    more the rarer it is, and for less in a long description.  Searches without
    a match give no row.  ``searches`` is a short list: each spell is read once
    and keeps only its length and its counts of the searched words.
    """
    spark = spells.sparkSession
    asked = spark.range(1).select(*[F.array_distinct(lower_words(F.lit(s))) for s in searches]).first()
    terms = sorted({word for own in asked for word in own})
    if not terms:
        return spark.createDataFrame([], "search string, position int, url string, title string, score double")

    plain = F.array_join(F.transform("description", lambda p: F.regexp_replace(p, "<[^>]*>", "")), "\n")
    texts = spells.select("url", "title", unescape_html(plain).alias("text"))
    words = texts.select("url", "title", F.coalesce(lower_words(F.col("text")), F.array().cast("array<string>")).alias("words"))
    count = lambda term: F.size(F.filter("words", lambda w: w == term))
    counted = words.select("url", "title", F.size("words").alias("length"), *[count(t).alias(f"n{i}") for i, t in enumerate(terms)])
    counted = write_table(counted, run_folder(spark, "searched-words"))

    holding = [F.count_if(F.col(f"n{i}") > 0) for i in range(len(terms))]
    total, mean, *found = counted.agg(F.count("*"), F.avg("length"), *holding).first()
    weight = F.lit(saturation) * (1 - by_length + by_length * F.col("length") / (mean or 1.0))

    def score(term: str):
        i = terms.index(term)
        rarity = F.log(F.lit(1 + (total - found[i] + 0.5) / (found[i] + 0.5)))
        return rarity * (saturation + 1) * F.col(f"n{i}") / (F.col(f"n{i}") + weight)

    scores = [
        F.struct(F.lit(s).alias("search"), F.round(sum((score(w) for w in own), F.lit(0.0)), 6).alias("score"),
                 F.greatest(F.lit(0), F.lit(0), *[F.col(f"n{terms.index(w)}") for w in own]).alias("most"))
        for s, own in dict(zip(searches, asked)).items()
    ]
    matches = counted.select("url", "title", F.inline(F.array(*scores))).where("most > 0")
    # Spark keeps the k best of every task before it brings a search's matches together.
    best = Window.partitionBy("search").orderBy(F.desc("score"), "url")
    return matches.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "search", "position", "url", "title", "score"
    )

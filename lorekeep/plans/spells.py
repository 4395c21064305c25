"""Spell jobs: records extracted from stored pages, the exported collection and the searches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.functions.text import normal_form, unescape_html
from lorekeep.operators import fields as X
from lorekeep.operators import index as I
from lorekeep.operators import pages as P
from lorekeep.operators import search as S
from lorekeep.session import run_folder
from lorekeep.sources import collection as C
from lorekeep.tables import SPELL_FIELDS, load

# -- extracted from stored pages ---------------------------------------------


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "wiki_pages")


def _spell_blocks(spark: SparkSession, tables: str) -> DataFrame:
    return P.spell_page_blocks(_pages(spark, tables))


def extract_page_blocks(spark: SparkSession, tables: str) -> DataFrame:
    return P.extract_page_blocks(P.scanned_pages(_pages(spark, tables), "title", "blocks"))


def extract_index_links(spark: SparkSession, tables: str) -> DataFrame:
    return P.extract_index_links(P.scanned_pages(_pages(spark, tables), "child_links"))


def extract_description(spark: SparkSession, tables: str) -> DataFrame:
    return X.extract_description(extract_page_blocks(spark, tables)).select("url", "description")


def extract_school(spark: SparkSession, tables: str) -> DataFrame:
    return X.extract_school(_spell_blocks(spark, tables)).select("url", "school")


def extract_class_levels(spark: SparkSession, tables: str) -> DataFrame:
    return X.extract_class_levels(_spell_blocks(spark, tables)).select("url", "classes")


def extract_casting(spark: SparkSession, tables: str) -> DataFrame:
    return X.extract_casting(_spell_blocks(spark, tables)).select("url", "casting")


def extract_effects(spark: SparkSession, tables: str) -> DataFrame:
    return X.extract_effects(_spell_blocks(spark, tables)).select("url", "effects")


def build_spells(spark: SparkSession, tables: str) -> DataFrame:
    return P.build_spells(_pages(spark, tables))


def spell_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each version of each spell's record over all stored fetches, to see what a rule said at a given time."""
    return P.spell_history(_pages(spark, tables))


def spells_per_school(spark: SparkSession, tables: str) -> DataFrame:
    return S.spells_per_school(build_spells(spark, tables))


def description_word_index(spark: SparkSession, tables: str) -> DataFrame:
    """``(word, url, n_occurrences)`` over the text of spell descriptions.

    Tags are removed and character references decoded; words are runs of
    Unicode letters or digits, lower-cased.  Pair form keeps common words
    spread over many tasks.
    """
    spells = build_spells(spark, tables)
    paras = spells.select("url", F.explode("description").alias("p"))
    text = paras.select("url", unescape_html(F.regexp_replace("p", "<[^>]*>", "")).alias("t"))
    words = text.select("url", F.explode(F.regexp_extract_all("t", F.lit(r"([\p{L}\p{N}]+)"), 1)).alias("w"))
    return words.groupBy(F.lower("w").alias("word"), "url").agg(F.count("*").alias("n_occurrences"))


def _described(spark: SparkSession, tables: str) -> DataFrame:
    """(url, title, description) of every stored spell page, without the other fields."""
    return _spell_blocks(spark, tables).select("url", "title", X.description_of(F.col("blocks")).alias("description"))


SEARCHES = ("silent flame ward", "heals blood", "Naïve whisper")


def spell_text_search(spark: SparkSession, tables: str, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """The ten spells whose descriptions answer each search best, best first."""
    return S.search_text(_described(spark, tables), list(searches))


def spell_catalogue_build(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Whole spell job: follow index child lists to spell pages, extract records, replace the collection.

    Index hrefs matching no current page and listed pages dropped for lacking
    a heading or paragraphs are written as reports beside the collection.
    """
    out = out or run_folder(spark, "spell_catalogue_build")
    scanned_path = os.path.join(out, "scanned")
    P.scanned_pages(_pages(spark, tables)).write.mode("overwrite").parquet(scanned_path)
    scanned = spark.read.parquet(scanned_path)
    listed = P.extract_index_links(scanned).select(F.col("href").alias("url")).distinct()
    urls = scanned.select("url")
    listed.join(urls, "url", "left_anti").write.mode("overwrite").parquet(os.path.join(out, "unmatched_hrefs"))
    targets = scanned.join(listed, "url", "left_semi")
    blocks = P.extract_page_blocks(targets)
    targets.join(blocks.select("url"), "url", "left_anti").select("url").write.mode("overwrite").parquet(
        os.path.join(out, "dropped_pages")
    )
    records = X.spell_record(blocks)
    return C.Collection(spark, os.path.join(out, "collection")).replace(records)


# -- the exported collection --------------------------------------------------


def _docs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return C.parse_spell_docs(load(spark, tables, "spell_docs"))


def spell_docs_parse(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Typed spell records; unparseable documents are written to a quarantine table."""
    spells, bad = _docs(spark, tables)
    out = out or run_folder(spark, "spell_docs_parse")
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spells


def flatten_spells(spark: SparkSession, tables: str) -> DataFrame:
    return S.flatten_spells(_docs(spark, tables)[0])


def search_any_entry(spark: SparkSession, tables: str) -> DataFrame:
    return S.search_any_entry(_docs(spark, tables)[0]).select("doc_id", "title")


def search_positional(spark: SparkSession, tables: str) -> DataFrame:
    return S.search_positional(_docs(spark, tables)[0]).select("doc_id", "title")


def search_sql(spark: SparkSession, tables: str) -> DataFrame:
    return S.search_sql(S.flatten_spells(_docs(spark, tables)[0]))


def spells_per_class_level(spark: SparkSession, tables: str) -> DataFrame:
    return S.spells_per_class_level(_docs(spark, tables)[0])


def _search_job(spark: SparkSession, tables: str, out: str | None, job: str, pick) -> DataFrame:
    spells, bad = _docs(spark, tables)
    out = out or run_folder(spark, job)
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return S.summarize_matches(pick(spells))


def spell_search_any_entry_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _search_job(spark, tables, out, "spell_search_any_entry_job", S.search_any_entry)


def spell_search_positional_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _search_job(spark, tables, out, "spell_search_positional_job", S.search_positional)


def spell_search_sql_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return _search_job(
        spark, tables, out, "spell_search_sql_job", lambda s: S.search_sql(S.flatten_spells(s), view="flat_spells")
    )


def _collection(spark: SparkSession, tables: str) -> DataFrame:
    return C.latest_by_url(_docs(spark, tables)[0])


def spell_catalogue_upsert(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge page-extracted spells into the stored collection by url, the page winning.

    The collection lives under ``out/collection`` as versions; the first merge
    starts from the exported documents (newest per url).  Documents without a
    url stay in every version untouched and are not returned.  Merging again
    with the same pages writes an identical version.
    """
    out = out or run_folder(spark, "spell_catalogue_upsert")
    folder = os.path.join(out, "collection")
    fresh = build_spells(spark, tables).withColumn("origin", F.lit("page"))
    docs, _ = _docs(spark, tables)
    stored = C.latest_by_url(docs).unionByName(docs.filter(F.col("url").isNull()))
    seed = stored.select("url", F.lit("collection").alias("origin"), *SPELL_FIELDS)
    return C.merge_into_collection(spark, folder, fresh, seed).filter(F.col("url").isNotNull())


def spell_catalogue_diff(spark: SparkSession, tables: str) -> DataFrame:
    """``(url, change, changed_fields)`` between the collection and the spells now on the pages."""
    old = _collection(spark, tables).select("url", F.struct(*SPELL_FIELDS).alias("o"))
    new = build_spells(spark, tables).select("url", F.struct(*SPELL_FIELDS).alias("n"))
    j = old.join(new, "url", "full_outer")
    diffs = F.array(*[F.when(~F.col(f"o.{f}").eqNullSafe(F.col(f"n.{f}")), F.lit(f)) for f in sorted(SPELL_FIELDS)])
    changed = F.filter(diffs, lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    return (
        j.select(
            "url",
            F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed").when(F.size(changed) > 0, "changed").alias("change"),
            F.when(F.col("o").isNull() | F.col("n").isNull(), empty).otherwise(changed).alias("changed_fields"),
        ).filter(F.col("change").isNotNull())
    )


# -- creatures meet spells ------------------------------------------------------


def _cited(spark: SparkSession, tables: str) -> DataFrame:
    postings = I.explode_postings(load(spark, tables, "creature_records"))
    return postings.groupBy("spell").agg(F.count_distinct("creature").alias("n_creatures"))


def _titles(spark: SparkSession, tables: str) -> DataFrame:
    return _spell_blocks(spark, tables).select("url", normal_form(F.col("title")).alias("nf"))


def orphan_spell_refs(spark: SparkSession, tables: str) -> DataFrame:
    """Cited spell names whose normal form matches no spell page title."""
    cited = _cited(spark, tables).withColumn("nf", normal_form(F.col("spell")))
    titles = _titles(spark, tables).select("nf").distinct()
    return cited.join(titles, "nf", "left_anti").select("spell", "n_creatures")


def spell_refs_unresolved_by_creature(spark: SparkSession, tables: str) -> DataFrame:
    """``(link, unresolved, n_unresolved)``: per scraped creature page, the cited spells no page title names.

    ``unresolved`` holds the distinct non-empty spell strings of the page's
    records whose normal form matches no spell page title, sorted; pages whose
    citations all resolve give no row.  It points at scraping errors page by
    page.  The (link, spell) pairs are deduplicated before the anti-join with
    the distinct title forms, and grouped per page only at the end.
    """
    records = load(spark, tables, "creature_records")
    cited = (
        records.select("link", F.explode("spells").alias("spell"))
        .filter(F.col("spell").isNotNull() & (F.col("spell") != ""))
        .distinct()
    )
    titles = _titles(spark, tables).select("nf").distinct()
    missing = cited.withColumn("nf", normal_form(F.col("spell"))).join(titles, "nf", "left_anti")
    return missing.groupBy("link").agg(F.sort_array(F.collect_set("spell")).alias("unresolved")).select(
        "link", "unresolved", F.size("unresolved").cast("bigint").alias("n_unresolved")
    )


def spell_refs_resolved(spark: SparkSession, tables: str) -> DataFrame:
    """Each cited spell name with the sorted urls of spell pages whose title has its normal form."""
    cited = _cited(spark, tables).withColumn("nf", normal_form(F.col("spell")))
    by_nf = _titles(spark, tables).groupBy("nf").agg(F.sort_array(F.collect_set("url")).alias("urls"))
    return cited.join(by_nf, "nf", "left").select(
        "spell", F.coalesce("urls", F.array().cast("array<string>")).alias("urls"), "n_creatures"
    )


def verbal_spell_casters(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(creature, n_spells, spells)``: who can cast a low-level wizard or sorcerer spell that needs only a voice.

    Such creatures can still cast when bound or disarmed.  Spells are matched
    by the normal form of their names, so spelling variants count, and listed
    by the titles of the stored collection.  Unparseable documents go to a
    quarantine table.
    """
    spells, bad = _docs(spark, tables)
    bad.write.mode("overwrite").parquet(os.path.join(out or run_folder(spark, "verbal_spell_casters"), "quarantine"))
    wanted = S.search_any_entry(spells).select("title", normal_form(F.col("title")).alias("nf")).where("nf != ''").distinct()
    cited = I.explode_postings(load(spark, tables, "creature_records"))
    castable = cited.withColumn("nf", normal_form(F.col("spell"))).join(wanted, "nf")
    return castable.groupBy("creature").agg(F.sort_array(F.collect_set("title")).alias("spells")).select(
        "creature", F.size("spells").cast("bigint").alias("n_spells"), "spells"
    )

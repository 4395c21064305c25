"""Spell page field rules, as Spark Column expressions over inner-HTML blocks.

A field is a bold label, one white space character and a value that may be
linked.  The rules read it in that order: `labelled` finds the labels and what
follows them, `linked_word` takes an anchor off the front of such a text, and
each field then reads its own kind of tail.  Where several labels of a piece
give a value, the last one counts.

A *word* is ASCII letters, digits and ``_``; white space is JavaScript's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.text import JS_SPACE, JS_SPACE_CHARS, js_trim

WORD = r"\w+"
PHRASE = rf"[\w{JS_SPACE_CHARS}+?]+"  # what a label of several words holds
EFFECT_TEXT = rf"^[\w{JS_SPACE_CHARS}()+?]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it.

    A plain Column is copied to each place that names it, and rules built on
    rules would grow beyond what Spark plans quickly.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _last(items: Column) -> Column:
    return F.try_element_at(items, F.lit(-1))


def _is(text: Column, pattern: str) -> Column:
    return text.rlike(f"^(?:{pattern})$")


def _start(text: Column, pattern: str) -> Column:
    """What ``pattern`` matches at the start of ``text``; null if nothing."""
    found = F.regexp_extract(text, f"^(?:{pattern})", 0)
    return F.when(found != "", found)


def labelled(text: Column, label: str) -> Column:
    """``array<struct<label, rest>>``: bold labels of the given form and all text after each.

    A label counts only with one white space character behind it, which is
    not part of ``rest``.
    """

    def read(parts: Column, part: Column, i: Column) -> Column:
        onward = F.array_join(F.slice(parts, i + 1, F.size(parts)), "<b>")
        name = F.substring_index(part, "</b>", 1)
        fits = (i > 0) & F.contains(part, F.lit("</b>")) & _is(name, label)
        after = F.when(fits, F.substr(onward, F.length(name) + len("</b>") + 1))
        return _let(
            after,
            lambda t: F.when(_start(t, JS_SPACE).isNotNull(), F.struct(name.alias("label"), F.substr(t, F.lit(2)).alias("rest"))),
        )

    found = _let(F.split(text, "<b>", -1), lambda parts: F.transform(parts, lambda part, i: read(parts, part, i)))
    return F.filter(found, lambda x: x.isNotNull())


def linked_word(text: Column, before: str = "") -> Column:
    """``struct<word, link, tail>`` of an anchor around one word at the start of ``text``, or null.

    The anchor ends at the first ``</a>`` with a lone word before it and a
    match of ``before`` behind it.
    """
    held = lambda part: F.substring_index(part, ">", -1)

    def fits(ends: Column, part: Column, i: Column) -> Column:
        word = (i < F.size(ends) - 1) & F.contains(part, F.lit(">")) & _is(held(part), WORD)
        return word & F.get(ends, i + 1).rlike(before) if before else word

    def read(ends: Column, at: Column) -> Column:
        return F.when(
            F.get(ends, F.lit(0)).startswith("<a") & (at > 0),
            F.struct(
                held(F.get(ends, at - 1)).alias("word"),
                F.concat(F.array_join(F.slice(ends, 1, F.greatest(at, F.lit(1))), "</a>"), F.lit("</a>")).alias("link"),
                F.array_join(F.slice(ends, at + 1, F.size(ends)), "</a>").alias("tail"),
            ),
        )

    first = lambda ends: F.array_position(F.transform(ends, lambda part, i: fits(ends, part, i)), True).cast("int")
    return _let(F.split(text, "</a>", -1), lambda ends: _let(first(ends), lambda at: read(ends, at)))


def _linked(entries: Column) -> Column:
    """The entries whose text starts with a linked word, as ``struct<label, a>``."""
    read = F.transform(entries, lambda e: F.struct(e["label"].alias("label"), linked_word(e["rest"]).alias("a")))
    return F.filter(read, lambda e: e["a"].isNotNull())


# -- school ------------------------------------------------------------------


def school_of(fragment: Column) -> Column:
    """``struct<type, value, link, speciality>`` of a header fragment, all '' without a linked school.

    The speciality follows the school: an anchor in parentheses if the
    fragment has one anywhere, else a plain word, in parentheses or not.
    """
    none = F.lit("")

    def speciality(tail: Column) -> Column:
        opened = F.regexp_extract(tail, rf"^{JS_SPACE}\((.*)", 1)
        plain = F.regexp_extract(tail, rf"^{JS_SPACE}\(?({WORD})", 1)
        linked = _let(linked_word(opened), lambda a: F.when(a["tail"].startswith(")"), a["word"]))
        return F.when(F.contains(fragment, F.lit("(<a")), linked).otherwise(F.when(plain != "", plain))

    def read(found: Column) -> Column:
        return F.when(
            found.isNotNull(),
            F.struct(
                found["label"].alias("type"), found["a"]["word"].alias("value"), found["a"]["link"].alias("link"),
                speciality(found["a"]["tail"]).alias("speciality"),
            ),
        ).otherwise(F.struct(none.alias("type"), none.alias("value"), none.alias("link"), none.alias("speciality")))

    return _let(_last(_linked(labelled(fragment, WORD))), read)


# -- class levels ------------------------------------------------------------


def _level_entries(piece: Column) -> Column:
    """Classes are what stands before a closing tag, levels the number after it."""

    def read(parts: Column, part: Column, i: Column) -> Column:
        level = F.regexp_extract(F.get(parts, i + 1), rf"^{WORD}>{JS_SPACE}(\d+)", 1)
        in_anchor = F.exists(F.slice(parts, 1, i + 1), lambda x: F.contains(x, F.lit("<a")))
        entries = lambda names: F.when(
            in_anchor & (level != "") & (F.size(names) <= 2) & F.forall(names, lambda n: _is(n, WORD)),
            F.transform(names, lambda n: F.struct(n.alias("class"), level.try_cast("int").alias("level"))),
        )
        return _let(F.split(F.substring_index(part, ">", -1), "/", -1), entries)

    none = F.array(F.struct(F.lit("").alias("class"), F.lit(None).cast("int").alias("level")))
    shared = lambda found: F.get(F.filter(found, lambda x: F.size(x) == 2), F.lit(0))
    every = _let(F.split(piece, "</", -1), lambda parts: F.transform(parts, lambda part, i: read(parts, part, i)))
    return _let(F.filter(every, lambda x: x.isNotNull()), lambda found: F.coalesce(shared(found), _last(found), none))


def classes_of(level_piece: Column) -> Column:
    """``array<struct<class, level>>`` of the header's level piece (``[]`` when absent)."""
    pieces = F.split(level_piece, ",", -1)
    return F.coalesce(F.flatten(F.transform(pieces, _level_entries)), F.array().cast("array<struct<class:string,level:int>>"))


# -- casting -----------------------------------------------------------------


def _casting_entry(line: Column) -> Column:
    """A label with a list if the line has a comma, else with one value: ``1 standard``, or the whole rest."""
    amount = lambda e: _start(e["rest"], rf"\d+{JS_SPACE}{WORD}")
    # A value that is a whole rest takes in any later label.
    pick = lambda labels: F.coalesce(F.get(F.filter(labels, lambda e: amount(e).isNull()), F.lit(0)), _last(labels))
    listed = F.contains(line, F.lit(","))
    items = F.transform(F.split(F.get(F.split(line, "</b>", -1), F.lit(1)), ",", -1), js_trim)
    none = F.struct(F.lit("").alias("type"), F.array(F.lit("")).alias("values"), F.lit(False).alias("is_list"))

    def read(found: Column) -> Column:
        one = F.array(F.coalesce(amount(found), found["rest"]))
        values = F.when(listed, items).otherwise(one)
        return F.when(
            found.isNotNull(), F.struct(found["label"].alias("type"), values.alias("values"), listed.alias("is_list"))
        ).otherwise(none)

    return _let(_let(labelled(line, PHRASE), pick), read)


def casting_of(block: Column) -> Column:
    """One labelled scalar or list per ``<br>`` line; null when the block is missing."""
    return F.transform(F.split(block, "<br>", -1), _casting_entry)


# -- effects -----------------------------------------------------------------


def _effect_entry(piece: Column) -> Column:
    """A label with plain text, or with a linked word and the text after it; a lone linked word if neither."""

    text_after = lambda text: _start(text, EFFECT_TEXT[1:])
    entry = lambda *values: F.struct(*[v.alias(n) for v, n in zip(values, ("type", "value", "link"))])

    def linked(label: Column, anchor: Column) -> Column:
        return _let(text_after(anchor["tail"]), lambda more: entry(
            label, F.concat(anchor["word"], more), F.concat(anchor["link"], more)))

    def read(e: Column) -> Column:
        with_anchor = _let(linked_word(e["rest"], EFFECT_TEXT), lambda a: linked(e["label"], a))
        return _let(text_after(e["rest"]), lambda plain: F.when(
            plain.isNotNull(), entry(e["label"], plain, F.lit(None).cast("string"))).otherwise(with_anchor))

    def best(found: Column) -> Column:
        link = _last(F.filter(F.transform(found, lambda x: x["link"]), lambda x: x.isNotNull()))
        return _let(_last(found), lambda x: F.when(x.isNotNull(), entry(x["type"], x["value"], F.coalesce(link, F.lit("")))))

    found = F.filter(F.transform(labelled(piece, PHRASE), read), lambda x: x["value"].isNotNull())
    lone = _let(_last(_linked(labelled(piece, WORD))), lambda x: F.when(
        x.isNotNull(), entry(x["label"], x["a"]["word"], x["a"]["link"])))
    return F.coalesce(_let(found, best), lone, entry(F.lit(""), F.lit(""), F.lit("")))


def effects_of(block: Column) -> Column:
    """One entry per ``<br>`` line, and per ``;`` piece of a line; ``[]`` when the block is missing."""
    lines = F.split(block, "<br>", -1)
    pieces = F.flatten(F.transform(lines, lambda ln: F.split(ln, ";", -1)))
    return F.coalesce(F.transform(pieces, _effect_entry), F.array().cast("array<struct<type:string,value:string,link:string>>"))


# -- description ---------------------------------------------------------------


def description_of(blocks: Column, marker: str = "DESCRIPTION") -> Column:
    """Blocks after the first one containing ``marker`` (case-sensitive)."""
    at = F.array_position(F.transform(blocks, lambda b: F.instr(b, marker) > 0), True)
    return F.filter(blocks, lambda b, i: (at > 0) & (i >= at))


# -- DataFrame operators -----------------------------------------------------


def _block(i: int) -> Column:
    return F.get(F.col("blocks"), i)


def extract_school(blocks_df: DataFrame) -> DataFrame:
    """Add ``school``: block 0 up to its first ``;``."""
    return blocks_df.withColumn("school", school_of(F.split(_block(0), ";", -1)[0]))


def extract_class_levels(blocks_df: DataFrame) -> DataFrame:
    """Add ``classes``: the comma entries of block 0's second ``;`` piece."""
    return blocks_df.withColumn("classes", classes_of(F.get(F.split(_block(0), ";", -1), 1)))


def extract_casting(blocks_df: DataFrame) -> DataFrame:
    """Add ``casting`` from block 2 (null with fewer than three blocks)."""
    return blocks_df.withColumn("casting", casting_of(_block(2)))


def extract_effects(blocks_df: DataFrame) -> DataFrame:
    """Add ``effects`` from block 4 (``[]`` with fewer than five blocks)."""
    return blocks_df.withColumn("effects", effects_of(_block(4)))


def extract_description(blocks_df: DataFrame, marker: str = "DESCRIPTION") -> DataFrame:
    """Add ``description``: the blocks after the first marker block."""
    return blocks_df.withColumn("description", description_of(F.col("blocks"), marker))


def spell_record(blocks_df: DataFrame, *keep: str) -> DataFrame:
    """Assemble the nested spell record from ``(url, title, blocks)`` in one projection, after the columns to ``keep``."""
    header = F.split(_block(0), ";", -1)
    return blocks_df.select(
        "url",
        *keep,
        "title",
        school_of(header[0]).alias("school"),
        classes_of(F.get(header, 1)).alias("classes"),
        casting_of(_block(2)).alias("casting"),
        effects_of(_block(4)).alias("effects"),
        description_of(F.col("blocks")).alias("description"),
    )

"""Spell page field rules on hand-written fragments."""

import pytest
from pyspark.sql import functions as F

from lorekeep.operators import fields as X


def A(x):
    return f'<a href="/p">{x}</a>'


def one(spark, col_fn, text):
    df = spark.createDataFrame([(text,)], "s string")
    return df.select(col_fn(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "fragment, value, speciality",
    [
        (f"<b>School</b> {A('evocation')} [fire]", "evocation", None),
        (f"<b>School</b> {A('conjuration')} (creation)", "conjuration", "creation"),
        (f"<b>School</b> {A('enchantment')} ({A('compulsion')})", "enchantment", "compulsion"),
        (f"<b>School</b> {A('illusion')} glamer", "illusion", "glamer"),
        (f"<b>School</b> {A('illusion')} ({A('two words')})", "illusion", None),
    ],
)
def test_school(spark, fragment, value, speciality):
    s = one(spark, X.school_of, fragment)
    assert s["type"] == "School"
    assert s["value"] == value
    assert s["link"] == A(value)
    assert s["speciality"] == speciality


def test_school_without_link_is_empty(spark):
    s = one(spark, X.school_of, "<b>School</b> evocation")
    assert tuple(s) == ("", "", "", "")


def test_class_levels(spark):
    piece = f"<b>Level</b> {A('bard')} 2, {A('sorcerer/wizard')} 3, witch 4"
    got = [tuple(r) for r in one(spark, X.classes_of, piece)]
    assert got == [("bard", 2), ("sorcerer", 3), ("wizard", 3), ("", None)]


@pytest.mark.parametrize(
    "piece, expected",
    [
        (f"{A('bard')} x", [("", None)]),
        (f"{A('summoner (unchained)')} 2", [("", None)]),
        ("<b>Level</b> 3", [("", None)]),
        (f"{A('Druid')} 1 {A('ranger')} 2", [("ranger", 2)]),
        (f"{A('a/b/c')} 4", [("", None)]),
    ],
)
def test_class_level_misses_and_ties(spark, piece, expected):
    assert [tuple(r) for r in one(spark, X.classes_of, piece)] == expected


def test_class_levels_absent_piece(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(X.classes_of(F.col("s")).alias("v")).first()["v"] == []


@pytest.mark.parametrize(
    "line, type_, values, is_list",
    [
        ("<b>Casting Time</b> 1 standard action", "Casting Time", ["1 standard"], False),
        ("<b>Components</b> V", "Components", ["V"], False),
        ("<b>Components</b> V, S, M (sand, petals)", "Components", ["V", "S", "M (sand", "petals)"], True),
        ("Components V", "", [""], False),
        ("<b>Components</b>V", "", [""], False),
        ("<b>Casting Time</b> see text ", "Casting Time", ["see text "], False),
    ],
)
def test_casting(spark, line, type_, values, is_list):
    (entry,) = one(spark, X.casting_of, line)
    assert (entry["type"], list(entry["values"]), entry["is_list"]) == (type_, values, is_list)


def test_casting_lines_split_on_br(spark):
    got = one(spark, X.casting_of, "<b>Casting Time</b> 1 round<br><b>Components</b> V, S")
    assert [(e["type"], list(e["values"])) for e in got] == [("Casting Time", ["1 round"]), ("Components", ["V", "S"])]


def test_casting_missing_block_is_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(X.casting_of(F.col("s")).alias("v")).first()["v"] is None


@pytest.mark.parametrize(
    "block, expected",
    [
        ("<b>Range</b> close (25 ft. + 5 ft./2 levels)", [("Range", "close (25 ft", "")]),
        ("<b>Duration</b> 1 round/level", [("Duration", "1 round", "")]),
        (
            f"<b>Saving Throw</b> {A('Will')} negates; <b>Spell Resistance</b> yes",
            [("Saving Throw", "Will negates", f"{A('Will')} negates"), ("Spell Resistance", "yes", "")],
        ),
        (f"<b>Range</b> {A('touch')}", [("Range", "touch", A("touch"))]),
        (f"<b>Saving Throw</b> {A('Will')}", [("", "", "")]),
        (f"<b>Range</b> {A('two words')} x", [("", "", "")]),
        ("<b>Area</b> 20-ft. burst<br>none", [("Area", "20", ""), ("", "", "")]),
    ],
)
def test_effects(spark, block, expected):
    got = [tuple(e) for e in one(spark, X.effects_of, block)]
    assert got == expected


def test_effects_take_the_first_anchor_that_text_follows(spark):
    will, reflex = A("Will"), A("Reflex")
    got = one(spark, X.effects_of, f"<b>Saving Throw</b> {will}/{reflex} negates")
    assert [tuple(e) for e in got] == [("Saving Throw", "Reflex negates", f"{will}/{reflex} negates")]
    got = one(spark, X.effects_of, f"<b>Target</b> {A('one')}, {A('creature')} touched")
    assert [(e["type"], e["value"]) for e in got] == [("Target", "creature touched")]


def test_effects_entity_after_label_splits_on_semicolon(spark):
    got = [tuple(e) for e in one(spark, X.effects_of, "<b>Range</b>&nbsp;touch")]
    assert got == [("", "", ""), ("", "", "")]


def test_effects_missing_block_is_empty(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(X.effects_of(F.col("s")).alias("v")).first()["v"] == []


def test_description_after_first_marker(spark):
    df = spark.createDataFrame([(["a", "DESCRIPTION", "b", "DESCRIPTION"],), (["x", "y"],)], "blocks array<string>")
    got = [r["d"] for r in df.select(X.description_of(F.col("blocks")).alias("d")).collect()]
    assert got == [["b", "DESCRIPTION"], []]


def test_spell_record_uses_block_positions(spark):
    blocks = [
        f"<b>School</b> {A('evocation')}; <b>Level</b> {A('wizard')} 3; <b>Domain</b> {A('fire')} 2",
        "CASTING",
        "<b>Casting Time</b> 1 standard action<br><b>Components</b> V",
        "EFFECT",
        "<b>Range</b> long",
        "DESCRIPTION",
        "text",
    ]
    df = spark.createDataFrame([("u", "T", blocks)], "url string, title string, blocks array<string>")
    r = X.spell_record(df).first()
    assert r["school"]["value"] == "evocation"
    assert [tuple(c) for c in r["classes"]] == [("wizard", 3)]
    assert r["casting"][0]["type"] == "Casting Time"
    assert [tuple(e) for e in r["effects"]] == [("Range", "long", "")]
    assert r["description"] == ["text"]

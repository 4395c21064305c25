"""The index over creature edits: withdrawals, late and repeated edits, and restarts."""

import datetime as dt
import os
import random

from lorekeep.streaming.edits import creature_index_live
from lorekeep.tables import CREATURE_EDITS


def _edit(edit_id, link, hour, name, spells, deleted=False):
    return (edit_id, link, dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour), deleted, name, spells)


def _deliver(spark, folder, number, edits):
    spark.createDataFrame(edits, CREATURE_EDITS).coalesce(1).write.parquet(os.path.join(folder, f"delivery={number}"))


def _index(df):
    return {r.spell: (r.creatures, r.n_creatures) for r in df.collect()}


def _expected(edits):
    newest = {}
    for e in edits:
        newest[e[1]] = max(newest.get(e[1], e), e, key=lambda x: (x[2], x[0]))
    index = {}
    for _, _, _, deleted, name, spells in newest.values():
        for spell in spells or [] if name and not deleted else []:
            if spell:
                index.setdefault(spell, set()).add(name)
    return {spell: (sorted(names), len(names)) for spell, names in index.items()}


def test_pairs_stay_until_no_page_gives_them(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    run = lambda: _index(creature_index_live(spark, os.path.join(src, "*"), out))
    os.makedirs(src)
    _deliver(spark, src, 0, [_edit(1, "a", 1, "Ash", ["Fly", "Web", None, ""]), _edit(2, "b", 1, "Ash", ["Fly"])])
    assert run() == {"Fly": (["Ash"], 1), "Web": (["Ash"], 1)}
    _deliver(spark, src, 1, [_edit(4, "a", 5, "Ash", None), _edit(3, "a", 3, "Ash", ["Web"])])
    assert run() == {"Fly": (["Ash"], 1)}
    _deliver(spark, src, 2, [_edit(5, "b", 2, None, None, deleted=True), _edit(1, "a", 1, "Ash", ["Fly", "Web"])])
    assert run() == {}
    assert run() == {}  # no new input


def test_any_order_and_batches_equal_the_newest_edits(spark, scratch):
    pick = random.Random(7)
    edits = [
        _edit(i, f"l{pick.randrange(8)}", pick.randrange(20), pick.choice(["Imp", "Rat", "Elf", "", None]),
              pick.choice([None, [], pick.choices(["Fly", "Web", "Ward", "", None], k=3)]), pick.random() < 0.2)
        for i in range(120)
    ]
    edits += pick.sample(edits, 30)
    pick.shuffle(edits)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    for n in range(3):
        _deliver(spark, src, n, edits[n * 50 : n * 50 + 50])
        got = _index(creature_index_live(spark, os.path.join(src, "*"), out, max_files=1))
        assert got == _expected(edits[: n * 50 + 50])


def test_no_edits_give_an_empty_index(spark, scratch):
    src = os.path.join(scratch, "src")
    _deliver(spark, src, 0, [])
    assert _index(creature_index_live(spark, os.path.join(src, "*"), os.path.join(scratch, "out"))) == {}

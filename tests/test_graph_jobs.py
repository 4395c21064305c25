"""The whole graph jobs against graphs built name by name, in the order that the index is written."""

import os

import pytest

from lorekeep.plans import bestiary
from lorekeep.tables import load

GREEN, RED = (0, 255, 0, 0), (255, 0, 0, 0)


def _graph(records):
    """Colours by name, the last write winning, and the (spell, creature) edges."""
    pairs = {(s, r.name) for r in records if r.name for s in r.spells or [] if s}
    colours = {}
    for spell in sorted({s for s, _ in pairs}):
        colours[spell] = ("spell", *GREEN)
        for creature in sorted(c for s, c in pairs if s == spell):
            colours[creature] = ("creature", *RED)
    return colours, pairs


def test_exported_graph_reads_back_whole(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    colours, pairs = _graph(load(spark, tables, "creature_records").collect())
    rows = bestiary.spell_creature_graph_export(spark, tables, out=scratch).collect()
    nodes = [(r.id, (r.r, r.g, r.b, r.a)) for r in rows if r.kind == "node"]
    edges = [(r.id, r.target) for r in rows if r.kind == "edge"]
    assert sorted(nodes) == sorted((name, c[1:]) for name, c in colours.items())
    assert sorted(edges) == sorted(pairs)


@pytest.mark.parametrize("scale, found", [("sf0.001", False), ("sf0.01", True)])  # the smallest site's graph is empty
def test_graph_from_pages_counts_edges_per_vertex(spark, data_dir, scratch, scale, found):
    tables = os.path.join(data_dir, scale)
    colours, pairs = _graph(bestiary.build_creatures(spark, tables).collect())
    got = bestiary.bestiary_graph_end_to_end(spark, tables, out=scratch).collect()
    want = {name: (*colour, sum(name in pair for pair in pairs)) for name, colour in colours.items()}
    assert len(got) == len(want) and bool(want) == found
    assert {r.id: tuple(r)[1:] for r in got} == want

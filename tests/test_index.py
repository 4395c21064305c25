"""Postings, the inverted index and the coloured graph on a small hand-made set."""

from lorekeep.operators import index as I
from lorekeep.tables import CREATURE_RECORDS

# Made-up creature records, with an empty name, an empty list and an empty spell.
RECORDS = [
    ("l1", "Imp", ["Fly", "Fly", ""]),
    ("l2", "Imp", ["Web"]),
    ("l3", "Shadow", ["Fly"]),
    ("l4", "Lich", ["Shadow"]),
    ("l5", "Rat", []),
    ("l6", "", ["Web"]),
    ("l7", None, ["Fly"]),
    ("l8", "Ghost", None),
    ("l9", " ", [None, "Fly"]),
]


def _records(spark, rows=RECORDS):
    return spark.createDataFrame(rows, CREATURE_RECORDS)


def test_postings_and_distinct(spark):
    p = I.explode_postings(_records(spark, RECORDS[:6]))
    assert p.count() == 5
    assert I.distinct_pairs(p, "spell", "creature").count() == 4


def test_blank_name_counts_as_a_name(spark):
    p = I.explode_postings(_records(spark))
    assert sorted(tuple(r) for r in p.filter("creature = ' '").collect()) == [("Fly", " ")]


def test_index(spark):
    idx = I.inverted_index(I.explode_postings(_records(spark, RECORDS[:6])))
    got = {r["spell"]: (list(r["creatures"]), r["n_creatures"]) for r in idx.collect()}
    assert got == {"Fly": (["Imp", "Shadow"], 2), "Shadow": (["Lich"], 1), "Web": (["Imp"], 1)}


def test_graph_edges_and_vertices(spark):
    idx = I.inverted_index(I.explode_postings(_records(spark, RECORDS[:6])))
    assert I.index_edges(idx).count() == 4
    v = {r["id"]: (r["kind"], r["r"], r["g"], r["b"], r["a"]) for r in I.graph_vertices(idx, I.index_edges(idx)).collect()}
    green, red = ("spell", 0, 255, 0, 0), ("creature", 255, 0, 0, 0)
    assert v == {"Fly": green, "Web": green, "Shadow": green, "Imp": red, "Lich": red}


def test_empty_index_row_gives_isolated_spell(spark):
    idx = spark.createDataFrame(
        [("Fly", ["Imp", "Shadow"]), ("Shadow", ["Lich"]), ("Web", ["Imp"]), ("Wish", [])],
        "spell string, creatures array<string>",
    )
    v = {r["id"]: r["kind"] for r in I.graph_vertices(idx, I.index_edges(idx)).collect()}
    assert v["Wish"] == "spell" and len(v) == 6
    assert I.index_edges(idx).count() == 4


def test_shared_name_written_last_as_creature(spark):
    # "Zap" is a spell, and a creature in the later row "Zzz": its last write is red.
    idx = spark.createDataFrame([("Zap", ["Imp"]), ("Zzz", ["Zap"])], "spell string, creatures array<string>")
    v = {r["id"]: r["kind"] for r in I.graph_vertices(idx, I.index_edges(idx)).collect()}
    assert v == {"Zap": "creature", "Imp": "creature", "Zzz": "spell"}


def test_cooccurrence_counts_distinct_creatures(spark):
    rows = [("a", "Imp", ["Fly", "Web", "Fly"]), ("b", "Rat", ["Web", "Fly"]), ("c", "Elf", ["Web"])]
    co = I.spell_cooccurrence(I.graph_edges(I.explode_postings(_records(spark, rows))))
    assert [tuple(r) for r in co.collect()] == [("Fly", "Web", 2)]


def test_topk_orders_by_count_then_spell(spark):
    rows = [("a", "Imp", ["B", "A"]), ("b", "Rat", ["B", "A", "C"]), ("c", "Elf", ["C"])]
    top = I.spell_popularity_topk(I.explode_postings(_records(spark, rows)), k=2)
    assert [tuple(r) for r in top.orderBy("position").collect()] == [(1, "A", 2), (2, "B", 2)]


def test_name_collisions(spark):
    rows = [("l1", "Imp", []), ("l2", "Imp", []), ("l2", "Imp", ["x"]), ("l3", "", []), ("l4", "Rat", [])]
    got = [tuple(r) for r in I.creature_name_collisions(_records(spark, rows)).collect()]
    assert got == [("Imp", 2, ["l1", "l2"])]


def test_approx_counts_close_to_exact(spark):
    rows = [(f"l{i}", f"c{i}", ["Hot"] + (["Cold"] if i % 50 == 0 else [])) for i in range(3000)]
    p = I.explode_postings(_records(spark, rows))
    est = {r["spell"]: r["approx_creatures"] for r in I.approx_creatures_per_spell(p).collect()}
    assert abs(est["Hot"] - 3000) <= 0.05 * 3000
    assert abs(est["Cold"] - 60) <= max(2, 0.05 * 60)
    top = {r["spell"]: r["approx_count"] for r in I.approx_top_spells(p).collect()}
    assert set(top) == {"Hot", "Cold"}


def test_cooccurrence_splits_hot_creatures(spark, monkeypatch):
    import itertools

    monkeypatch.setattr(I, "PAIR_CHUNK", 2)
    # One creature name with many spells (as when many pages share a name), one with few.
    rows = [("h1", "Hydra", [f"S{i}" for i in range(9)] + ["S3"]), ("i1", "Imp", ["S1", "S2", "T"]),
            ("h2", "Hydra", ["U", "S0"])]
    edges = I.graph_edges(I.explode_postings(_records(spark, rows)))
    got = {(r["spell_a"], r["spell_b"]): r["n_creatures"] for r in I.spell_cooccurrence(edges).collect()}
    spells_of = {}
    for _, name, spells in rows:
        spells_of.setdefault(name, set()).update(spells)
    want = {}
    for spells in spells_of.values():
        for x, y in itertools.combinations(sorted(spells), 2):
            want[(x, y)] = want.get((x, y), 0) + 1
    assert got == want


def test_tasks_that_pair_spells_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(I, "PAIRS_A_TASK", 10)
    edges = I.graph_edges(I.explode_postings(_records(spark, [("h", "Hydra", [f"S{i}" for i in range(40)])])))
    pairs = I.spell_cooccurrence(edges)
    assert pairs.count() == 780
    assert pairs.rdd.getNumPartitions() >= 78

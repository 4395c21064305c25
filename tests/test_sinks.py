"""Round trips through the JSON and GEXF sinks."""

import glob
import json
import os
import xml.etree.ElementTree as ET

import pytest

from lorekeep.sources import sinks
from lorekeep.tables import CREATURE_RECORDS

ROWS = [("l1", "Imp", ["Fly", "Web"]), ("l2", 'Quote "Q" & <Co>', []), ("l3", "Rat", ["Fly"]), ("l4", None, None)]


def test_json_array_one_valid_array_per_file(spark, scratch):
    df = spark.createDataFrame(ROWS, CREATURE_RECORDS)
    path = os.path.join(scratch, "arr")
    sinks.write_json_array(df, path, shards=3, key="link")
    files = [f for f in glob.glob(os.path.join(path, "**", "part-*"), recursive=True)]
    assert len(files) >= 2
    total = 0
    for f in files:
        with open(f, encoding="utf-8") as fh:
            arr = json.load(fh)
        assert isinstance(arr, list)
        total += len(arr)
    assert total == len(ROWS)
    back = sinks.read_json_array(spark, path, CREATURE_RECORDS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS, key=lambda r: r[0])


def test_json_array_empty_input(spark, scratch):
    path = os.path.join(scratch, "empty")
    sinks.write_json_array(spark.createDataFrame([], CREATURE_RECORDS), path)
    (f,) = glob.glob(os.path.join(path, "part-*"))
    with open(f) as fh:
        assert json.load(fh) == []


def test_large_json_array_is_read_by_several_tasks(spark, scratch):
    rows = [(f"l{i:04d}", f"]\n[{i}, ", [f"S{i}", "},"]) for i in range(2_000)]
    path = os.path.join(scratch, "large")
    sinks.write_json_array(spark.createDataFrame(rows, CREATURE_RECORDS), path, shards=1)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        declared, inferred = sinks.read_json_array(spark, path, CREATURE_RECORDS), sinks.read_json_array(spark, path)
        assert declared.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, declared.collect())) == rows
        assert sorted(map(tuple, inferred.select("link", "name", "spells").collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_json_records_in_any_layout(spark, scratch):
    records = [{"spell": "Fly", "creatures": ["Imp"]}, {"spell": "Web", "creatures": []}]
    lines, indented, closed = (os.path.join(scratch, n) for n in ("lines.json", "indented.json", "closed.json"))
    for path, text in (
        (lines, "\n".join(map(json.dumps, records))),
        (indented, json.dumps(records, indent=2)),
        (closed, "[\n  " + ",\n  ".join(map(json.dumps, records)) + "\n]\n"),
    ):
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    want = [("Fly", ["Imp"]), ("Web", [])]
    read = lambda df: sorted(map(tuple, df.select("spell", "creatures").collect()))
    for schema in (None, "spell string, creatures array<string>"):
        assert read(sinks.read_json_records(spark, lines, schema)) == want
        assert read(sinks.read_json_records(spark, indented, schema, array=True)) == want
        assert read(sinks.read_json_array(spark, closed, schema)) == want
    with pytest.raises(Exception, match="one object per line"):
        sinks.read_json_array(spark, indented, "spell string").collect()


def test_json_lines_renamed(spark, scratch):
    df = spark.createDataFrame([("Fly", ["Imp"])], "spell string, creatures array<string>")
    path = os.path.join(scratch, "jl")
    sinks.write_json_lines(df, path, names=["Sort", "Liste des créatures"])
    back = spark.read.json(path).first().asDict()
    assert back == {"Sort": "Fly", "Liste des créatures": ["Imp"]}


def test_gexf_parts_form_one_document(spark, scratch):
    v = spark.createDataFrame(
        [("Fly", 0, 255, 0, 0), ("Imp", 255, 0, 0, 0), ('A&B "x" <y>', 255, 0, 0, 0)] + [(f"n{i:03d}", 255, 0, 0, 0) for i in range(50)],
        "id string, r int, g int, b int, a int",
    )
    e = spark.createDataFrame([("Fly", "Imp"), ("Fly", 'A&B "x" <y>')] + [("Fly", f"n{i:03d}") for i in range(50)],
                              "source string, target string")
    path = os.path.join(scratch, "g.gexf")
    # Keep several output parts even for this tiny graph.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_gexf(v.repartition(4), e.repartition(4), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(parts) > 1
    doc = "".join(open(p, encoding="utf-8").read() for p in parts)
    root = ET.fromstring(doc)
    ns = {"g": sinks.GEXF_NS, "viz": sinks.GEXF_VIZ_NS}
    graph = root.find("g:graph", ns)
    assert graph.get("defaultedgetype") == "directed"
    nodes = graph.findall("g:nodes/g:node", ns)
    assert {n.get("id") for n in nodes} >= {"Fly", "Imp", 'A&B "x" <y>'}
    assert len(graph.findall("g:edges/g:edge", ns)) == 52
    back = {(r["kind"], r["id"], r["target"]) for r in sinks.read_gexf(spark, path).collect()}
    assert ("node", 'A&B "x" <y>', None) in back and ("edge", "Fly", 'A&B "x" <y>') in back
    assert len(back) == 53 + 52

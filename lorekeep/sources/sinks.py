"""Sinks: JSON Lines, JSON arrays and GEXF graph documents, written by executors.

None of them gathers rows on the driver.  Multi-part outputs are laid out so
that each part is valid on its own (one JSON array per shard) or so that the
parts, joined in name order, form one document (GEXF).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorekeep.session import run_folder
from lorekeep.sources import store

GEXF_NS = "http://www.gexf.net/1.2draft"
GEXF_VIZ_NS = "http://www.gexf.net/1.2draft/viz"


def write_json_lines(df: DataFrame, path: str, names: list[str] | None = None, single_file: bool = False,
                     mode: str = "errorifexists") -> None:
    """Write rows as JSON Lines, optionally renaming columns; fails if ``path`` exists by default.

    ``single_file`` funnels everything through one task and is meant for small
    reports only.
    """
    out = df.toDF(*names) if names else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).json(path)


def write_json_array(df: DataFrame, path: str, shards: int = 1, key: str | None = None,
                     mode: str = "overwrite") -> None:
    """Write rows as JSON arrays ``[r1,\\nr2,...]``, one valid array per output file.

    Rows are hashed on ``key`` (every column when not given) into ``shards``
    shards; each shard is written by one task into its own ``shard=N`` folder.
    An empty input gives one file holding ``[]``.
    """
    spark = df.sparkSession
    cols = df.columns
    h = F.xxhash64(F.col(key)) if key else F.xxhash64(*[F.col(c) for c in cols])
    rows = df.select(F.pmod(h, F.lit(shards)).cast("int").alias("shard"), F.to_json(F.struct(*cols)).alias("j"))
    w = Window.partitionBy("shard").orderBy("j")
    numbered = rows.withColumn("i", F.row_number().over(w)).withColumn(
        "n", F.count("*").over(Window.partitionBy("shard"))
    )
    lines = numbered.select(
        "shard",
        "i",
        F.concat(
            F.when(F.col("i") == 1, "[").otherwise(""), F.col("j"), F.when(F.col("i") == F.col("n"), "]").otherwise(",")
        ).alias("value"),
    )
    # Written in one pass; a write of no rows makes no ``shard=N`` folder, and
    # then this call's own empty output is replaced by one ``[]`` file.
    (
        lines.repartition(shards, "shard")
        .sortWithinPartitions("shard", "i")
        .select("shard", "value")
        .write.mode(mode)
        .partitionBy("shard")
        .text(path)
    )
    if not any(n.startswith("shard=") for n in store.list_names(spark, path)):
        spark.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _array_records(spark, path: str) -> DataFrame:
    """``value``: the JSON text of each record of arrays that hold one object per line.

    Such files are read in splits, so many tasks share a large array.  Any
    other layout fails rather than lose records.
    """
    text = F.regexp_replace(F.regexp_replace("value", r"^\s*\[", ""), r"[,\]]\s*$", "")
    whole = F.col("value").startswith("{") & F.col("value").endswith("}")
    wrong = F.raise_error(F.concat(F.lit("not an array with one object per line: "), F.substr("value", F.lit(1), F.lit(80))))
    # Blank lines are told apart here too, as Spark may evaluate this before the filter.
    record = F.when(whole, F.col("value")).when(F.col("value") != "", wrong)
    return spark.read.text(path).select(F.trim(text).alias("value")).filter(F.col("value") != "").select(record.alias("value"))


def read_json_array(spark, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read arrays written by :func:`write_json_array`, or laid out alike: one object per line.

    Without a ``schema``, the records are stored as JSON Lines in the run's
    shared folder and it is inferred from all of them.
    """
    records = _array_records(spark, path)
    if schema is not None:
        return records.select(F.from_json("value", schema).alias("r")).select("r.*")
    lines = run_folder(spark, "json-array")
    records.write.text(lines)
    return spark.read.json(lines)


def read_json_records(spark, path: str, schema: T.StructType | str | None = None, array: bool = False) -> DataFrame:
    """Read JSON Lines, inferring the schema if none is given.

    With ``array``, each file holds one JSON array in any layout and is read
    whole by one task; :func:`read_json_array` shares out large ones.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path, multiLine=array)


# -- GEXF ----------------------------------------------------------------------


def xml_escape(c: Column) -> Column:
    """Escape text for an XML attribute; line breaks and tabs become character references."""
    out = F.regexp_replace(c, r"[\x00-\x08\x0B\x0C\x0E-\x1F]", "")
    for ch, ref in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"),
                    ("\n", "&#10;"), ("\r", "&#13;"), ("\t", "&#9;")):
        out = F.replace(out, F.lit(ch), F.lit(ref))
    return out


def xml_unescape(c: Column) -> Column:
    out = c
    for ch, ref in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"),
                    ("\n", "&#10;"), ("\r", "&#13;"), ("\t", "&#9;"), ("&", "&amp;")):
        out = F.replace(out, F.lit(ref), F.lit(ch))
    return out


def write_gexf(vertices: DataFrame, edges: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directed GEXF 1.2 graph as ordered text parts.

    ``vertices`` has ``id, r, g, b, a`` and ``edges`` has ``source, target``.
    Every line carries a ``(section, key)`` sort key; a global sort makes the
    part files, taken in name order, one well-formed document, while nodes and
    edges are formatted and written in parallel.
    """
    spark = vertices.sparkSession
    head = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        f'<gexf xmlns="{GEXF_NS}" xmlns:viz="{GEXF_VIZ_NS}" version="1.2">',
        '  <graph defaultedgetype="directed" mode="static">',
        "    <nodes>",
    ]
    middle = ["    </nodes>", "    <edges>"]
    tail = ["    </edges>", "  </graph>", "</gexf>"]
    fixed = [(0, f"{i:04d}", s) for i, s in enumerate(head)] + [(2, f"{i:04d}", s) for i, s in enumerate(middle)] + [
        (4, f"{i:04d}", s) for i, s in enumerate(tail)
    ]
    frame = spark.createDataFrame(fixed, "section int, key string, value string")
    vid = xml_escape(F.col("id"))
    nodes = vertices.select(
        F.lit(1).alias("section"),
        F.col("id").alias("key"),
        F.format_string(
            '      <node id="%s" label="%s"><viz:color r="%d" g="%d" b="%d" a="%d"/></node>',
            vid, vid, F.col("r"), F.col("g"), F.col("b"), F.col("a"),
        ).alias("value"),
    )
    eid = F.sha1(F.concat_ws("\u0000", F.col("source"), F.col("target")))
    edge_lines = edges.select(
        F.lit(3).alias("section"),
        F.concat_ws("\u0000", F.col("source"), F.col("target")).alias("key"),
        F.format_string(
            '      <edge id="%s" source="%s" target="%s"/>', eid, xml_escape(F.col("source")), xml_escape(F.col("target"))
        ).alias("value"),
    )
    doc = frame.unionByName(nodes).unionByName(edge_lines)
    doc.orderBy("section", "key").select("value").write.mode(mode).text(path)


_NODE_RE = r'^\s*<node id="([^"]*)" label="[^"]*"><viz:color r="(\d+)" g="(\d+)" b="(\d+)" a="(\d+)"/></node>\s*$'
_EDGE_RE = r'^\s*<edge id="[^"]*" source="([^"]*)" target="([^"]*)"/>\s*$'


def read_gexf(spark, path: str) -> DataFrame:
    """Read a graph written by :func:`write_gexf` back into rows.

    ``(kind, id, target, r, g, b, a)``: one ``node`` row per node element with
    its colour and one ``edge`` row per edge element (``id`` is the source).
    """
    lines = spark.read.text(path)
    v = F.col("value")
    nodes = lines.filter(v.rlike(_NODE_RE)).select(
        F.lit("node").alias("kind"),
        xml_unescape(F.regexp_extract(v, _NODE_RE, 1)).alias("id"),
        F.lit(None).cast("string").alias("target"),
        *[F.regexp_extract(v, _NODE_RE, i).cast("int").alias(n) for i, n in zip(range(2, 6), "rgba")],
    )
    edges = lines.filter(v.rlike(_EDGE_RE)).select(
        F.lit("edge").alias("kind"),
        xml_unescape(F.regexp_extract(v, _EDGE_RE, 1)).alias("id"),
        xml_unescape(F.regexp_extract(v, _EDGE_RE, 2)).alias("target"),
        *[F.lit(None).cast("int").alias(n) for n in "rgba"],
    )
    return nodes.unionByName(edges)

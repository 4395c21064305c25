"""Declared schemas of the wiki tables and a loader that applies them.

The stored tables are read with these schemas (never inferred), so a column
that changes type upstream fails loudly instead of silently widening.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WIKI_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)
EDGE_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
SPELL_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("doc", T.StringType()),
    ]
)
CREATURE_RECORDS = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("spells", T.ArrayType(T.StringType())),
    ]
)
CREATURE_EDITS = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("name", T.StringType()),
        T.StructField("spells", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS = {
    "wiki_pages": WIKI_PAGES,
    "rulebook_pages": WIKI_PAGES,
    "edge_lines": EDGE_LINES,
    "spell_docs": SPELL_DOCS,
    "creature_records": CREATURE_RECORDS,
    "creature_edits": CREATURE_EDITS,
}

# The nested spell record produced by the extraction jobs and the collection.
SCHOOL = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("speciality", T.StringType()),
    ]
)
CLASS_LEVEL = T.StructType([T.StructField("class", T.StringType()), T.StructField("level", T.IntegerType())])
CASTING = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("values", T.ArrayType(T.StringType())),
        T.StructField("is_list", T.BooleanType()),
    ]
)
EFFECT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("link", T.StringType()),
    ]
)
SPELL_FIELDS = ["title", "school", "classes", "casting", "effects", "description"]
SPELL = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("school", SCHOOL),
        T.StructField("classes", T.ArrayType(CLASS_LEVEL)),
        T.StructField("casting", T.ArrayType(CASTING)),
        T.StructField("effects", T.ArrayType(EFFECT)),
        T.StructField("description", T.ArrayType(T.StringType())),
    ]
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))

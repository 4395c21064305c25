"""Merkle manifest of a table: one root digest that vouches for every row.

Each source's rows are the leaves of a tree, whose top is the source's
subroot; the subroots are the leaves of one more tree, whose top is the root.
A tree is computed in aligned blocks of neighbouring leaves, a group each, whose tops are the leaves of the next, much smaller level.

Trees are persistent.  A changed row makes a new version of its block's tree,
which copies the ancestors of the changed leaf and shares all other nodes.  The
version goes on above its block: there it needs only the untouched neighbours
on the way to the root, which each block gets from the level above.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lorekeep.operators.order import with_position
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

FANOUT = 3
BLOCK_LEVELS = 7  # levels of the trees that one task builds at a time: 2,187 leaves

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, at long, n long, digest string"
# The neighbours of each ancestor on the way up, left and right of it, as joined digests.
PATH = "tree string, at long, path array<struct<left: string, right: string>>, subroot string, root string"
PROOF = "doc_id {}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"

Sides = list[tuple[str, str]]


def leaf_digest(*fields: str | Column) -> Column:
    """The digest of a row: its values as text, each after its length in bytes; null is ``-``."""

    def encoded(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encoded, fields)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Node(NamedTuple):
    digest: str
    children: tuple["Node", ...] = ()


def _parent(children: tuple[Node, ...]) -> Node:
    return Node(_digest("".join(c.digest for c in children)), children)


def levels_of(n: int, most: int) -> int:
    """Levels of a block's tree in a tree of ``n`` leaves: fewer than ``most`` only if one block holds them all."""
    levels = 0
    while levels < most and FANOUT**levels < n:
        levels += 1
    return levels


def build(digests: list[str], levels: int) -> Node:
    """The tree over a block's leaves; the last run of a level may be short, down to a single node."""
    nodes = tuple(map(Node, digests))
    for _ in range(levels):
        nodes = tuple(_parent(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT))
    return nodes[0]


def changed(node: Node, at: int, levels: int, digest: str) -> Node:
    """The version of a tree with another leaf ``at``: new ancestors, all other nodes shared."""
    if not levels:
        return Node(digest)
    child, at = divmod(at, FANOUT ** (levels - 1))
    new = changed(node.children[child], at, levels - 1, digest)
    return _parent((*node.children[:child], new, *node.children[child + 1 :]))


def sides(node: Node, at: int, levels: int) -> Sides:
    """The neighbours of leaf ``at`` and of each of its ancestors in the tree, from the leaf up."""
    way = []
    while levels:
        levels -= 1
        child, at = divmod(at, FANOUT**levels)
        left, right = node.children[:child], node.children[child + 1 :]
        way.append(("".join(c.digest for c in left), "".join(c.digest for c in right)))
        node = node.children[child]
    return way[::-1]


def ascend(digest: str, way: Sides) -> str:
    """The digest that a node's version gives its last ancestor."""
    for left, right in way:
        digest = _digest(left + digest + right)
    return digest


def _block(nodes: pa.Table, most: int) -> tuple[pa.Table, Node, int]:
    nodes = nodes.sort_by("at")
    levels = levels_of(nodes["n"][0].as_py(), most)
    return nodes, build(nodes["digest"].to_pylist(), levels), levels


def _top(most: int, nodes: pa.Table) -> pa.Table:
    nodes, tree, _ = _block(nodes, most)
    first, size = nodes.slice(0, 1).to_pylist()[0], FANOUT**most
    return pa.table({
        "tree": [first["tree"]], "at": [first["at"] // size], "n": [-(-first["n"] // size)], "digest": [tree.digest],
    })


def _above(path: pa.Table) -> tuple[dict, Sides]:
    above = path.to_pylist()[0]
    return above, [(side["left"], side["right"]) for side in above["path"]]


def _paths(most: int, nodes: pa.Table, path: pa.Table) -> pa.Table:
    """The way to the root of each node of a block, given that of the block's top."""
    nodes, tree, levels = _block(nodes, most)
    above, way = _above(path)
    side = pa.struct([("left", pa.string()), ("right", pa.string())])
    paths = [[{"left": a, "right": b} for a, b in sides(tree, i, levels) + way] for i in range(len(nodes))]
    same = {c: pa.array([above[c]] * len(nodes), pa.string()) for c in ("subroot", "root")}
    return pa.table({"tree": nodes["tree"], "at": nodes["at"], "path": pa.array(paths, pa.list_(side)), **same})


def _proofs(most: int, leaves: pa.Table, path: pa.Table) -> pa.Table:
    """The proof of each leaf of a block, and the root of the version that its received digest makes."""
    leaves, tree, levels = _block(leaves, most)
    above, way = _above(path)
    upper = "".join(left + right for left, right in way)
    proofs, folded, unchanged = [], [], ascend(tree.digest, way)
    for i, (own, received) in enumerate(zip(leaves["digest"].to_pylist(), leaves["received"].to_pylist())):
        proofs.append(_digest("".join(left + right for left, right in sides(tree, i, levels)) + upper))
        folded.append(unchanged if received == own else ascend(changed(tree, i, levels, received).digest, way))
    same = {c: pa.array([above[c]] * len(leaves), pa.string()) for c in ("subroot", "root")}
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], **same, "proof_sha256": proofs, "folded_root": folded})


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, level by level, until each tree has one node."""
    levels, folder = [nodes], run_folder(nodes.sparkSession, "manifest-levels")
    while len(levels) < 2 or not levels[-1].where("n > 1").isEmpty():
        tops = _blocks(levels[-1], most).applyInArrow(lambda nodes: _top(most, nodes), NODE)
        levels.append(write_table(tops, f"{folder}/{len(levels)}"))
    return levels


def _blocks(nodes: DataFrame, most: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"at div {FANOUT**most}"))


def verify(docs: DataFrame, received: str = "text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``docs``, and whether each document's ``received`` text agrees with it.

    One row per document: ``doc_id``; its ``leaf``, its source's ``subroot``
    and the ``root``; ``proof_sha256``, the digest of all neighbours on its way
    to the root; ``folded_root``, the root that the received text leads to; and
    ``verified``, whether that is the root.  Leaves are ordered by doc_id, null
    first, rows that repeat an id by their digests; sources by UTF-8 bytes,
    null first.  Any column may be null, and columns besides ``FIELDS`` and
    ``received`` don't count.  An empty table has no rows and no root.
    """
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # never null, in the order of sources
    leaves = docs.select(
        tree.alias("tree"), "doc_id", leaf_digest(*FIELDS).alias("digest"),
        leaf_digest(*FIELDS[:-1], F.col(received)).alias("received"),
    )
    leaves = with_position(
        write_table(leaves, run_folder(spark, "manifest-leaves")), [F.asc(c) for c in ("tree", "doc_id", "digest", "received")], "at"
    )
    trees = leaves.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    levels = _climb(leaves.join(trees, "tree").withColumn("at", F.col("at") - F.col("first")).drop("first"), block_levels)

    subroots = with_position(levels[-1].select(F.col("tree").alias("of"), "digest"), [F.asc("of")], "at")
    count = F.lit(subroots.count()).cast("long")
    subroots = subroots.select("of", F.lit("").alias("tree"), (F.col("at") - 1).alias("at"), count.alias("n"), "digest")
    upper = _climb(subroots.drop("of"), block_levels)

    def descend(nodes: DataFrame, paths: DataFrame, function, schema: str) -> DataFrame:
        tops = paths.groupBy("tree", F.col("at"))
        return _blocks(nodes, block_levels).cogroup(tops).applyInArrow(lambda n, p: function(block_levels, n, p), schema)

    none = F.array().cast("array<struct<left: string, right: string>>")
    paths = upper[-1].select("tree", "at", none.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for level in upper[-2::-1]:
        paths = descend(level, paths, _paths, PATH)
    paths = paths.join(subroots.select("at", "of", "digest"), "at").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"), "root"
    )
    for level in levels[-2:0:-1]:
        paths = descend(level, paths, _paths, PATH)
    proofs = descend(levels[0], paths, _proofs, PROOF.format(docs.schema["doc_id"].dataType.simpleString()))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))

"""Manifests against a plain level-by-level hash tree, on made-up documents."""

from hashlib import sha256

import pytest

from lorekeep.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, digest int, at string"


def _h(text):
    return sha256(text.encode()).hexdigest()


def _leaf(values):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves):
    """The top of a tree, and each leaf's way up as (left, right) neighbours."""
    ways, nodes, place = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for way, at in zip(ways, place):
            way.append(("".join(nodes[at - at % 3 : at]), "".join(nodes[at + 1 : at - at % 3 + 3])))
        nodes = [_h("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        place = [at // 3 for at in place]
    return nodes[0], ways


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[:5]))) for s in sources}
    trees = {s: _tree([_leaf(r[:5]) for r in own[s]]) for s in sources}
    root, upper = _tree([trees[s][0] for s in sources])
    out = []
    for s, above in zip(sources, upper):
        for r, way in zip(own[s], trees[s][1]):
            folded = _leaf((*r[:4], r[5]))
            for left, right in way + above:
                folded = _h(left + folded + right)
            proof = _h("".join(left + right for left, right in way + above))
            out.append((r[0], _leaf(r[:5]), trees[s][0], root, proof, folded, folded == root))
    return sorted(out, key=repr)


def _rows():
    sizes = {None: 1, "": 2, "a": 3, "é": 4, "B": 10, "hot": 100}
    rows = [(s, k) for s, n in sizes.items() for k in range(n)]
    texts = ["plain", "two\nlines", "", None, "ü\n"]
    out = [(i, s, "en" if k % 3 else None, k, texts[i % 5]) for i, (s, k) in enumerate(rows)]
    out += [out[7], out[7], (None, "hot", None, None, "no id\n"), (None, None, None, None, None)]
    # Columns named like those the manifest uses are left alone.
    return [(*r, r[4] and r[4].replace("\n", ""), 1, "x") for r in out]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_a_plain_hash_tree(spark, levels):  # small blocks make trees of several distributed levels
    rows = _rows()
    got = merkle.verify(spark.createDataFrame(rows, SCHEMA).repartition(5), "received", levels).collect()
    assert sorted(map(tuple, got), key=repr) == _expected(rows)


def test_a_version_shares_all_nodes_but_the_ancestors():
    tree = merkle.build([str(i) for i in range(27)], 3)
    new = merkle.changed(tree, 13, 3, "other")
    assert new == merkle.build(["other" if i == 13 else str(i) for i in range(27)], 3)
    assert new.children[0] is tree.children[0] and new.children[1].children[0] is tree.children[1].children[0]


def test_an_empty_table_has_no_manifest_rows(spark):
    assert merkle.verify(spark.createDataFrame([], SCHEMA)).count() == 0

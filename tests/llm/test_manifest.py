"""The distributed hash tree, against one built in plain loops."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marmot.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, received long"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, n_chars):
    values = [row[0], row[3], row[2], n_chars, row[1]]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of a list of digests and each one's siblings, with their places."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            if place ^ 1 < len(nodes):
                siblings[k].append((place & 1, nodes[place ^ 1]))
            else:
                siblings[k].append(None)
        nodes = [h(*nodes[k: k + 2]) for k in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], siblings


def fold(node, siblings):
    for beside in siblings:
        node = h(node) if beside is None else h(beside[1], node) if beside[0] else h(node, beside[1])
    return node


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb([leaf(row, row[4]) for row in groups[name]]) for name in names}
    root, upper = climb([trees[name][0] for name in names])
    out = []
    for name, above in zip(names, upper):
        for row, below in zip(groups[name], trees[name][1]):
            path = below + above
            folded = fold(leaf(row, row[6]), path)
            out.append((row[0], leaf(row, row[4]), trees[name][0], root,
                        h(*[beside[1] for beside in path if beside]), folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_equal_to_plain_loops(spark, levels):
    rows = [(k, f"text é {k}" if k % 9 else None, [None, "", "en", "dé", "zz"][k % 5 if k < 20 else 2],
             "web", None if k % 7 == 3 else k, "x", None if k % 7 == 3 else k + (k % 4 == 0)) for k in range(37)]
    rows += [(None, "no id", "en", None, 5, "x", 6), (3, "same id", "dé", None, 5, "x", 5)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.manifest_report(docs, {"n_chars": "received"}, levels).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_versions_copy_only_ancestors(spark):
    docs = spark.createDataFrame([(k, "t", "en", "s", 1, "x", 1 + (k == 5)) for k in range(8)], SCHEMA)
    rows = manifest.tree_versions(docs, received={"n_chars": "received"}).orderBy("doc_id").collect()
    assert [row.copied is not None for row in rows] == [k == 5 for k in range(8)]
    assert len(rows[5].copied) == 3 and rows[5].copied[-1] == rows[5].version_root != rows[5].root


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "t", None, "s", 1, "x", 1)], SCHEMA)
    (only,) = manifest.manifest_report(docs).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == h()
    assert manifest.manifest_report(docs.where(F.lit(False))).count() == 0

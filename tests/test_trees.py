import pytest

from marmot.operators import hierarchy as h
from marmot.plans import trees
from tests.oracle import assert_same

CASES = [
    ("tree_ancestors", trees.TREE_ANCESTORS_SQL),
    ("tree_lineage_of_nodes", trees.TREE_LINEAGE_OF_NODES_SQL),
    ("tree_height", trees.TREE_HEIGHT_SQL),
    ("tree_node_depth", trees.TREE_NODE_DEPTH_SQL),
    ("tree_children_from_links", trees.TREE_CHILDREN_FROM_LINKS_SQL),
    ("tree_parent_of", trees.TREE_PARENT_OF_SQL),
    ("tree_descendants", trees.TREE_DESCENDANTS_SQL),
    ("tree_siblings", trees.TREE_SIBLINGS_SQL),
    ("subtree_sizes", trees.SUBTREE_SIZES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(trees, name)(spark, base), base, sql)


def _links(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "b"), ("e", "c"), ("f", "c"),
            ("f", "c"), ("x", "ghost")]
    return h.links_from_table(spark.createDataFrame(rows, "node_id string, parent string"))


def test_small_tree_both_encodings_agree(spark):
    links = _links(spark)
    anc = {(r.node_id, r.ancestor, r.level) for r in h.ancestors(links).collect()}
    assert {(a, lv) for n, a, lv in anc if n == "e"} == {("c", 1), ("b", 2), ("a", 3)}
    assert {(r.root, r.height) for r in h.tree_height(links).collect()} == {("a", 4)}
    depth = {r.node_id: (r.depth, r.top, r.rooted) for r in h.depth_and_top(links).collect()}
    assert depth["f"] == (3, "a", True) and depth["x"] == (1, "ghost", False)
    lists = h.children_from_links(links)
    desc = {(r.node_id, r.descendant, r.depth) for r in h.descendants(lists).collect()}
    assert desc == {(a, n, lv) for n, a, lv in anc}
    sib = {(r.node_id, r.sibling) for r in h.siblings(lists).collect()}
    assert sib == {("c", "d"), ("d", "c"), ("e", "f"), ("f", "e")}


def test_deep_chain(spark):
    rows = [("n0", None)] + [(f"n{i}", f"n{i - 1}") for i in range(1, 300)]
    links = spark.createDataFrame(rows, "node_id string, parent string")
    assert h.ancestors(links).count() == 300 * 299 // 2
    depth = {r.node_id: r.depth for r in h.depth_and_top(links).collect()}
    assert depth["n299"] == 299


def test_cycle_is_an_error(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "a")], "node_id string, parent string")
    with pytest.raises(h.CycleError):
        h.ancestors(links)
    lists = spark.createDataFrame([("a", ["b"]), ("b", ["c"]), ("c", ["a"])],
                                  "node_id string, children array<string>")
    with pytest.raises(h.CycleError):
        h.subtree_sizes(lists)


def test_lineage_of_a_long_chain_takes_few_steps(spark, monkeypatch):
    links = spark.createDataFrame([(f"n{k}", f"n{k - 1}" if k else None) for k in range(300)] + [("n5", "n4")],
                                  "node_id string, parent string")
    starts = spark.createDataFrame([("n100",), ("n0",), ("nobody",)], "node_id string")
    stored, stash = [], h._stash
    monkeypatch.setattr(h, "_stash", lambda df, name: stored.append(name) or stash(df, name))
    got = {tuple(row) for row in h.lineage(links, starts).collect()}
    assert got == ({("n100", "above", f"n{100 - d}", d) for d in range(1, 101)}
                   | {("n100", "below", f"n{100 + d}", d) for d in range(1, 200)}
                   | {("n0", "below", f"n{d}", d) for d in range(1, 300)})
    assert stored.count("lineage") <= 11
    with pytest.raises(h.CycleError):
        h.lineage(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "node_id string, parent string"),
                  spark.createDataFrame([("a",)], "node_id string"))

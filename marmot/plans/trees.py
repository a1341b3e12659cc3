"""Hierarchy jobs over ``tree_links`` (parent links) and ``tree_children``
(child lists) of a folder.

* tree_ancestors — every node's ancestors with their level.
* tree_lineage_of_nodes — everything above and below a few chosen nodes.
* tree_height — levels of each rooted tree.
* tree_node_depth — every node's depth, top of its chain and whether it is rooted.
* tree_children_from_links — parent links turned into sorted child lists.
* tree_parent_of / tree_descendants / tree_siblings / subtree_sizes — parents,
  all descendants with depth, siblings, and descendant counts and heights of
  a child-list forest.
* tree_sibling_chunks — siblings as each parent's children, in lists of bounded length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marmot.operators import hierarchy as h
from marmot.session import shared_dir
from marmot.sources.tables import read_table


CHOSEN_NODES = ("cat-0-0", "cat-0-40", "cat-0-199")


def _links(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_dir(spark)
    return h.links_from_table(read_table(spark, base_dir, "tree_links"))


def _lists(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_dir(spark)
    return read_table(spark, base_dir, "tree_children")


def tree_ancestors(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.ancestors(_links(spark, base_dir))


def tree_lineage_of_nodes(spark: SparkSession, base_dir: str,
                          nodes: Sequence[str] = CHOSEN_NODES) -> DataFrame:
    starts = spark.createDataFrame([(node,) for node in nodes], "node_id string")
    return h.lineage(_links(spark, base_dir), starts)


def tree_height(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.tree_height(_links(spark, base_dir))


def tree_node_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.depth_and_top(_links(spark, base_dir))


def tree_children_from_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.children_from_links(_links(spark, base_dir))


def tree_parent_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.parent_of(_lists(spark, base_dir))


def tree_descendants(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.descendants(_lists(spark, base_dir))


def tree_siblings(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.siblings(_lists(spark, base_dir))


def tree_sibling_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.sibling_chunks(_lists(spark, base_dir))


def subtree_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.subtree_sizes(_lists(spark, base_dir))


_LINKS = "WITH RECURSIVE l AS (SELECT DISTINCT node_id, parent FROM tree_links), "
_ANC = (_LINKS + "a(node_id, ancestor, level) AS (SELECT node_id, parent, 1 FROM l "
        "WHERE parent IS NOT NULL UNION ALL SELECT a.node_id, l.parent, a.level + 1 FROM a "
        "JOIN l ON l.node_id = a.ancestor WHERE l.parent IS NOT NULL) ")

TREE_ANCESTORS_SQL = _ANC + "SELECT node_id, ancestor, CAST(level AS INTEGER) AS level FROM a"

TREE_LINEAGE_OF_NODES_SQL = (
    _ANC + "SELECT node_id, 'above' AS relation, ancestor AS relative, CAST(level AS INTEGER) AS "
    "distance FROM a WHERE node_id IN ('cat-0-0', 'cat-0-40', 'cat-0-199') UNION ALL "
    "SELECT ancestor, 'below', node_id, CAST(level AS INTEGER) FROM a "
    "WHERE ancestor IN ('cat-0-0', 'cat-0-40', 'cat-0-199')")

TREE_HEIGHT_SQL = (
    _ANC + "SELECT r.node_id AS root, CAST(1 + coalesce(max(a.level), 0) AS INTEGER) AS height "
    "FROM l r LEFT JOIN a ON a.ancestor = r.node_id WHERE r.parent IS NULL GROUP BY r.node_id")

TREE_NODE_DEPTH_SQL = (
    _ANC + ", d AS (SELECT node_id, count(*) AS depth, arg_max(ancestor, level) AS top FROM a "
    "GROUP BY node_id) SELECT n.node_id, CAST(coalesce(d.depth, 0) AS INTEGER) AS depth, "
    "coalesce(d.top, n.node_id) AS top, coalesce(d.top, n.node_id) IN "
    "(SELECT node_id FROM l WHERE parent IS NULL) AS rooted "
    "FROM (SELECT DISTINCT node_id FROM l) n LEFT JOIN d ON d.node_id = n.node_id")

TREE_CHILDREN_FROM_LINKS_SQL = (
    _LINKS + "n AS (SELECT node_id FROM l UNION SELECT parent FROM l WHERE parent IS NOT NULL) "
    "SELECT n.node_id, coalesce(list_sort(list_distinct(list(l.node_id))), []) AS children "
    "FROM n LEFT JOIN l ON l.parent = n.node_id GROUP BY n.node_id")

_EDGES = ("WITH RECURSIVE e AS (SELECT DISTINCT parent, child FROM (SELECT node_id AS parent, "
          "unnest(children) AS child FROM tree_children) WHERE child IS NOT NULL), ")
_DESC = (_EDGES + "d(node_id, descendant, depth) AS (SELECT parent, child, 1 FROM e UNION ALL "
         "SELECT d.node_id, e.child, d.depth + 1 FROM d JOIN e ON e.parent = d.descendant) ")

TREE_PARENT_OF_SQL = _EDGES.replace("WITH RECURSIVE", "WITH").rstrip(", ") + \
    " SELECT child AS node_id, parent FROM e"

TREE_DESCENDANTS_SQL = (_DESC + "SELECT node_id, descendant, CAST(depth AS INTEGER) AS depth "
                        "FROM d")

TREE_SIBLINGS_SQL = (_EDGES.replace("WITH RECURSIVE", "WITH").rstrip(", ")
                     + " SELECT a.child AS node_id, b.child AS sibling FROM e a JOIN e b "
                     "ON a.parent = b.parent WHERE a.child <> b.child")

SUBTREE_SIZES_SQL = (
    _DESC + ", n AS (SELECT node_id FROM tree_children UNION SELECT child FROM e) "
    "SELECT n.node_id, count(d.descendant) AS descendants, "
    "CAST(1 + coalesce(max(d.depth), 0) AS INTEGER) AS height "
    "FROM n LEFT JOIN d ON d.node_id = n.node_id GROUP BY n.node_id")

"""A hash tree over a table of documents, and what changed copies do to its root.

Every row is a leaf.  The leaves of one group (a language, say) make a binary
tree in order of their ids; the roots of the groups, in order of group, make the
tree on top.  A copy of the table that differs in some rows gives a version of
the tree for each of them.  A version shares all nodes that its change leaves
alone and copies only the ancestors of the changed leaf.

Aligned blocks of leaves are folded by one task each, blocks of their roots by
the next round, and so on, so that billions of leaves take three rounds.  The way
from a block's root to the top then comes back to the block's leaves, where every
version continues along it.  No task holds more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marmot.session import fresh_path
from marmot.sources.materialize import materialize

#: Levels of the tree that one task folds: blocks of 4,096 nodes.
LEVELS = 12
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, place long, size long, digest string"
PATH = "tree string, place long, top string, path array<string>"


def digest_of(*parts: str) -> str:
    """Digest of a node from those below it, as lower-case hexadecimal text."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or `-` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(text.isNull(), "-").otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts]), 256)


def height(size: int) -> int:
    """Levels above the leaves of a tree with so many of them."""
    return (size - 1).bit_length()


class Block:
    """The nodes above an aligned block of leaves, level by level."""

    def __init__(self, leaves: list[str], levels: int) -> None:
        self.levels = [leaves]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([digest_of(*below[at: at + 2]) for at in range(0, len(below), 2)])

    def path(self, at: int) -> list[str]:
        """The sibling on each level, marked `<` or `>` by its side; empty where there is none."""
        found = []
        for nodes in self.levels[:-1]:
            beside = at ^ 1
            found.append(("<" if beside < at else ">") + nodes[beside] if beside < len(nodes) else "")
            at //= 2
        return found


def copied_ancestors(leaf: str, path: list[str]) -> list[str]:
    """New nodes from a changed leaf's parent to the top; all others are shared."""
    nodes, node = [], leaf
    for beside in path:
        node = digest_of(beside[1:], node) if beside[:1] == "<" else digest_of(node, beside[1:])
        nodes.append(node)
    return nodes


def _block(nodes: pd.DataFrame, levels: int) -> tuple[pd.DataFrame, Block]:
    nodes = nodes.sort_values("place")
    return nodes, Block(nodes["digest"].tolist(), min(levels, height(int(nodes["size"].iloc[0]))))


def _fold(key: tuple, nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    nodes, block = _block(nodes, levels)
    size = -(-int(nodes["size"].iloc[0]) // 2**levels)
    return pd.DataFrame([(*key, size, block.levels[-1][0])], columns=["tree", "place", "size", "digest"])


def _extend(nodes: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    nodes, block = _block(nodes, levels)
    rest = list(above["path"].iloc[0])
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "top": above["top"].iloc[0],
                         "path": [block.path(at) + rest for at in range(len(nodes))]})


def _versions(leaves: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    leaves, block = _block(leaves, levels)
    rest, subroot, root = list(above["path"].iloc[0]), above["subroot"].iloc[0], above["top"].iloc[0]
    rows = []
    for at, (key, leaf, changed) in enumerate(zip(leaves["id"], leaves["digest"], leaves["changed"])):
        path = block.path(at) + rest
        version = copied_ancestors(changed or leaf, path)
        rows.append((key, leaf, subroot, root, digest_of(*[beside[1:] for beside in path]),
                     version[-1] if version else changed or leaf, version if changed else None))
    return pd.DataFrame(rows, columns=["id", "leaf", "subroot", "root", "proof", "version_root", "copied"])


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their `place` in their tree, from 0, and the `size` of the tree.

    Rows are dealt by ranges of tree and order; one row for each tree in each range
    says how many came before, so a tree of any size is numbered by many tasks.
    """
    spark = rows.sparkSession
    dealt = materialize(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)),
        fresh_path(spark, "leaves"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
             .select("tree", "part", F.sum("n").over(tree).alias("size"),
                     (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return dealt.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")) \
        .drop("row", "part", "shift")


def _block_of(levels: int) -> Column:
    return F.shiftright("place", levels).alias("place")


def _paths_above(nodes: DataFrame, levels: int) -> DataFrame:
    """For every block of nodes, the root of its tree and the path from the block's root to it."""
    blocks = materialize(
        nodes.select("tree", "place", "size", "digest").groupBy("tree", _block_of(levels))
        .applyInPandas(lambda key, part: _fold(key, part, levels), NODE), fresh_path(nodes.sparkSession, "blocks"))
    if blocks.where("size > 1").isEmpty():
        nothing = F.array().cast("array<string>")
        return blocks.select("tree", "place", F.col("digest").alias("top"), nothing.alias("path"))
    return (blocks.groupBy("tree", _block_of(levels)).cogroup(_paths_above(blocks, levels).groupBy("tree", "place"))
            .applyInPandas(lambda part, above: _extend(part, above, levels), PATH))


def tree_versions(docs: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS, id_col: str = "doc_id",
                  group_col: str = "lang", received: dict[str, str] | None = None,
                  levels: int = LEVELS) -> DataFrame:
    """Digests of every row, and of the tree's version in which only this row is as received.

    `received` names, for fields that a copy of the table may have changed, the
    column with the copy's value.  The result has the id and

    * `leaf`, `subroot` (of the row's group) and `root` of the table as it is,
    * `proof`: digest of the leaf's siblings on the way to the root,
    * `version_root`: the root recomputed from the row as received and these siblings,
    * `copied`: the nodes of that version that are not shared, from the changed
      leaf's parent up; null for a row that was received unchanged.

    Groups come in byte order, null first, and leaves by id, null first; rows that
    share an id come by digest.  An empty table has no tree and gives no rows.
    `levels` sets how many levels of the tree one task folds.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    digest = leaf_digest([F.col(name) for name in fields])
    copy = leaf_digest([F.col((received or {}).get(name, name)) for name in fields])
    # A mark before the name keeps the rows without a group apart from those with an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), digest.alias("digest"), copy.alias("changed"))
    rows = rows.withColumn("changed", F.when(F.col("changed") != F.col("digest"), F.col("changed")))
    leaves = materialize(_placed(rows, ["id", "digest", "changed"]), fresh_path(spark, "tree-leaves"))
    within = materialize(_paths_above(leaves, levels), fresh_path(spark, "tree-paths"))
    groups = within.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                              F.col("top").alias("digest"))
    groups = materialize(_placed(groups, ["group"]), fresh_path(spark, "tree-groups"))
    on_top = (groups.groupBy("tree", _block_of(levels)).cogroup(_paths_above(groups, levels).groupBy("tree", "place"))
              .applyInPandas(lambda part, above: _extend(part, above, levels), PATH)
              .join(groups.select("place", "group"), "place"))
    above = within.select("tree", "place", F.col("top").alias("subroot"), "path").join(
        on_top.select(F.col("group").alias("tree"), "top", F.col("path").alias("rest")), "tree") \
        .select("tree", "place", "subroot", "top", F.concat("path", "rest").alias("path"))
    return (leaves.groupBy("tree", _block_of(levels)).cogroup(above.groupBy("tree", "place"))
            .applyInPandas(lambda part, above: _versions(part, above, levels),
                           f"id {kind}, leaf string, subroot string, root string, proof string, "
                           "version_root string, copied array<string>")
            .withColumnRenamed("id", id_col))


def manifest_report(docs: DataFrame, received: dict[str, str] | None = None, levels: int = LEVELS) -> DataFrame:
    """The tree's digests for every document, and whether the document was received unchanged."""
    return tree_versions(docs, received=received, levels=levels).select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"))

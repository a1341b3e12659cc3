"""Hierarchies stored as parent links or as child lists.

Two iterative algorithms, each a short loop of DataFrame joins whose every
step is written as a table to the shared folder and read back (so a lost
executor recomputes one step, not the whole history, plans stay small, and
the next join is planned from the step's real size).  The stopping test is
observed while the step is written, so a round costs one job:

* ``closure`` builds every (node, ancestor, level) row by path doubling.
  Round k joins each node's ancestor at distance 2^k to that ancestor's own
  ancestors up to 2^k, so a chain of depth d needs about log2(d) rounds and
  every output row is produced exactly once (a node has one parent).
* ``depth_and_top`` finds each node's depth and the top of its chain by
  pointer jumping over one row per node, again in about log2(d) rounds, with
  no output quadratic in the depth.

Nodes that share a parent form hot join keys on a very wide level; the other
side of each such join holds one row per key, and adaptive execution splits
the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marmot.operators.chunks import chunked_lists
from marmot.session import fresh_path
from marmot.sources.materialize import materialize

MAX_ROUNDS = 64


class CycleError(ValueError):
    """The parent links contain a cycle."""


def _stash(df: DataFrame, name: str) -> DataFrame:
    return materialize(df, fresh_path(df.sparkSession, name))


def links_from_table(tree_links: DataFrame) -> DataFrame:
    """Distinct (node_id, parent) rows of a parent-link table (copies dropped)."""
    return tree_links.select("node_id", "parent").distinct()


def edges_from_links(links: DataFrame) -> DataFrame:
    """(node_id, parent) for every non-null parent link."""
    return links.filter(F.col("parent").isNotNull()).select("node_id", "parent")


def edges_from_child_lists(tree_children: DataFrame) -> DataFrame:
    """(node_id=child, parent) from child lists; a child listed twice gives one row."""
    return (tree_children
            .select(F.col("node_id").alias("parent"),
                    F.explode(F.array_distinct("children")).alias("node_id"))
            .filter(F.col("node_id").isNotNull())
            .select("node_id", "parent"))


def closure(edges: DataFrame) -> DataFrame:
    """(node_id, ancestor, level) for every node and every ancestor above it."""
    pieces = [_stash(edges.select("node_id", F.col("parent").alias("ancestor"),
                                  F.lit(1).alias("level")), "closure")]
    step = 1
    for _ in range(MAX_ROUNDS):
        known = pieces[0]
        for piece in pieces[1:]:
            known = known.unionByName(piece)
        jump = (known.filter(F.col("level") == step)
                .select("node_id", F.col("ancestor").alias("_via")))
        above = known.select(F.col("node_id").alias("_via"), "ancestor",
                             F.col("level").alias("_above"))
        found = Observation()
        fresh = _stash(jump.join(above, "_via")
                       .select("node_id", "ancestor", (F.col("_above") + step).alias("level"))
                       .observe(found, F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col("node_id") == F.col("ancestor")).alias("loops")),
                       "closure")
        if found.get["rows"] == 0:
            return known
        if found.get["loops"]:
            raise CycleError("a node is its own ancestor")
        pieces.append(fresh)
        step *= 2
    raise CycleError("hierarchy deeper than 2^64 levels")


def lineage(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Everything above and below chosen nodes: node_id, relation, relative, distance.

    ``jumps`` leads from every node to its ancestor 1, 2, 4 and so on levels up.  What
    is known of the chosen nodes up to some distance, jumped from once more, gives
    all twice as far, so a forest of depth d takes about log2(d) rounds.
    """
    jumps = _stash(edges_from_links(links).distinct(), "jumps")
    known = starts.select("node_id").distinct()
    known = known.join(jumps.select("node_id").unionByName(
        jumps.select(F.col("parent").alias("node_id"))).distinct(), "node_id", "left_semi")
    found = _stash(known.select("node_id", F.explode(F.array(F.lit("above"), F.lit("below"))).alias("relation"),
                                F.col("node_id").alias("relative"), F.lit(0).alias("distance")), "lineage")
    deepest = left = jumps.count()
    step = 1
    while left:
        if step > deepest:
            raise CycleError("a node is its own ancestor")
        ways = jumps.select(F.lit("above").alias("relation"), F.col("node_id").alias("relative"),
                            F.col("parent").alias("_next")).unionByName(
            jumps.select(F.lit("below").alias("relation"), F.col("parent").alias("relative"),
                         F.col("node_id").alias("_next")))
        further = found.join(ways, ["relation", "relative"]).select(
            "node_id", "relation", F.col("_next").alias("relative"), (F.col("distance") + step).alias("distance"))
        found = _stash(found.unionByName(further), "lineage")
        seen = Observation()
        above = jumps.select(F.col("node_id").alias("parent"), F.col("parent").alias("_top"))
        jumps = _stash(jumps.join(above, "parent").select("node_id", F.col("_top").alias("parent"))
                       .observe(seen, F.count(F.lit(1)).alias("rows")), "jumps")
        left, step = seen.get["rows"], 2 * step
    return found.filter("distance > 0").select("node_id", "relation", "relative", "distance")


def ancestors(links: DataFrame) -> DataFrame:
    """Every (node_id, ancestor, level) of a parent-link forest; roots have none."""
    return closure(edges_from_links(links))


def descendants(tree_children: DataFrame) -> DataFrame:
    """Every (node_id, descendant, depth) of a child-list forest."""
    return closure(edges_from_child_lists(tree_children)).select(
        F.col("ancestor").alias("node_id"), F.col("node_id").alias("descendant"),
        F.col("level").alias("depth"))


def depth_and_top(links: DataFrame) -> DataFrame:
    """(node_id, depth, top, rooted) for every node of a parent-link table.

    ``top`` is the last node reached going up: the node itself for a root, or
    a parent named without a row of its own.  ``rooted`` is true when the top
    has a row with a null parent.
    """
    state = links.select(
        "node_id",
        F.col("parent").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
        F.col("parent").isNull().alias("done"),
        F.when(F.col("parent").isNull(), F.col("node_id")).alias("top"),
        F.col("parent").isNull().alias("rooted"),
    )
    moving_rows = Observation()
    state = _stash(state.observe(moving_rows, F.count_if(~F.col("done")).alias("moving")),
                   "depth")
    for _ in range(MAX_ROUNDS):
        if moving_rows.get["moving"] == 0:
            return state.select("node_id", "depth", "top", "rooted")
        other = state.select(*[F.col(c).alias(f"t_{c}") for c in state.columns])
        moving = state.filter(~F.col("done")).join(
            other, F.col("ptr") == F.col("t_node_id"), "left")
        missing = F.col("t_node_id").isNull()
        stepped = moving.select(
            "node_id",
            F.when(missing | F.col("t_done"), F.col("ptr")).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(missing, F.col("depth")).otherwise(F.col("depth") + F.col("t_depth"))
            .alias("depth"),
            (missing | F.col("t_done")).alias("done"),
            F.when(missing, F.col("ptr")).when(F.col("t_done"), F.col("t_top")).alias("top"),
            F.when(missing, F.lit(False)).when(F.col("t_done"), F.col("t_rooted"))
            .otherwise(F.lit(False)).alias("rooted"),
        )
        moving_rows = Observation()
        state = _stash(state.filter(F.col("done")).unionByName(stepped)
                       .observe(moving_rows, F.count_if(~F.col("done")).alias("moving")),
                       "depth")
    raise CycleError("parent links do not reach a top")


def tree_height(links: DataFrame) -> DataFrame:
    """(root, height): levels in each rooted tree, the root counting as one."""
    tops = depth_and_top(links)
    roots = links.filter(F.col("parent").isNull()).select(F.col("node_id").alias("root"))
    heights = (tops.filter(F.col("rooted")).groupBy(F.col("top").alias("root"))
               .agg((F.max("depth") + 1).alias("height")))
    return roots.join(heights, "root", "left").select(
        "root", F.coalesce("height", F.lit(1)).cast("int").alias("height"))


def children_from_links(links: DataFrame) -> DataFrame:
    """One sorted child list per node, [] for leaves, including named-only parents."""
    edges = edges_from_links(links)
    lists = edges.groupBy(F.col("parent").alias("node_id")).agg(
        F.sort_array(F.collect_set("node_id")).alias("children"))
    nodes = links.select("node_id").unionByName(
        edges.select(F.col("parent").alias("node_id"))).distinct()
    return nodes.join(lists, "node_id", "left").select(
        "node_id", F.coalesce("children", F.array().cast("array<string>")).alias("children"))


def parent_of(tree_children: DataFrame) -> DataFrame:
    """(node_id, parent) for every value held in a child list."""
    return edges_from_child_lists(tree_children)


def siblings(tree_children: DataFrame) -> DataFrame:
    """(node_id, sibling): distinct other children of the same parent."""
    edges = edges_from_child_lists(tree_children)
    other = edges.select(F.col("node_id").alias("sibling"), "parent")
    return (edges.join(other, "parent")
            .filter(F.col("node_id") != F.col("sibling"))
            .select("node_id", "sibling"))


def sibling_chunks(tree_children: DataFrame, size: int = 1000) -> DataFrame:
    """(parent, chunk, n, children): each parent's distinct children, at most ``size`` in a list.

    Nodes in lists of one parent are siblings, so this says the same as
    ``siblings`` in one entry per node instead of one per pair.
    """
    return (chunked_lists(edges_from_child_lists(tree_children), "parent", "node_id", size)
            .withColumnRenamed("items", "children"))


def subtree_sizes(tree_children: DataFrame) -> DataFrame:
    """(node_id, descendants, height) for every node of a child-list forest.

    Keeps one row per node.  After k rounds a node knows its part of the
    subtree that lies fewer than 2^k levels below it, and its ancestor 2^k
    levels up; a round adds the parts of the nodes that name it as that ancestor.
    """
    edges = edges_from_child_lists(tree_children)
    nodes = tree_children.select("node_id").unionByName(edges.select("node_id")).distinct()
    seen = Observation()
    state = _stash(nodes.join(edges, "node_id", "left").select(
        "node_id", F.col("parent").alias("above"), F.lit(1).cast("bigint").alias("size"),
        F.lit(1).alias("height")).observe(
            seen, F.count(F.lit(1)).alias("nodes"), F.count("above").alias("moving")), "sizes")
    step, n_nodes = 1, seen.get["nodes"]
    while seen.get["moving"]:
        if step > n_nodes:
            raise CycleError("a node is its own ancestor")
        below = state.filter(F.col("above").isNotNull()).groupBy(F.col("above").alias("node_id")).agg(
            F.sum("size").alias("_size"), (F.max("height") + step).alias("_height"))
        higher = state.select(F.col("node_id").alias("above"), F.col("above").alias("_next"))
        moved = (state.filter(F.col("above").isNotNull()).join(higher, "above", "left")
                 .select("node_id", F.col("_next").alias("above"), "size", "height"))
        seen = Observation()
        state = _stash(
            moved.unionByName(state.filter(F.col("above").isNull())).join(below, "node_id", "left")
            .select("node_id", "above", (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size"),
                    F.greatest("height", "_height").alias("height"))
            .observe(seen, F.count("above").alias("moving")), "sizes")
        step *= 2
    return state.select("node_id", (F.col("size") - 1).alias("descendants"), "height")

"""Merkle manifest of a dataset: one root that vouches for every row.

Each row's columns are hashed to a leaf.  Within a group, up to ``FAN`` nodes
in a row become one parent, level by level, until one node is left; the groups'
last nodes are joined to one root in the same way.  A row's siblings on the way
up are its proof: with them alone, anyone can fold the row to the root.

A level is built by an equijoin of the node table with itself: a node joins the
nodes of its run, its siblings, and the nodes in slot zero, which then hold the
whole run, emit the parents.
Levels shrink by the fan, so all of them together are half as large as the
leaves.  The proofs are handed down the same levels, from the root to the
leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.operators.ordered import number_rows
from subscriber_analytics.session import work_dir

FAN = 3
# Levels with no more nodes than this are joined in one task, without a shuffle.
SMALL_LEVEL = 20_000
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def leaf_hash(columns: tuple[str | Column, ...]) -> Column:
    """SHA-256 of all values, each with its length in front so that no two rows read alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _with_siblings(nodes: DataFrame, fan: int) -> DataFrame:
    """Add ``before`` and ``after``: digests of the same run's nodes on either side."""
    run = F.expr(f"nth div {fan}").alias("run")
    runs = (nodes.groupBy("tree", run).agg(F.array_sort(F.collect_list(F.struct("nth", "digest")))["digest"].alias("digests"))
            .hint("merge"))  # merged, no level passes through the driver
    return nodes.select("*", run).join(runs, ["tree", "run"]).selectExpr(
        *nodes.columns, f"array_join(slice(digests, 1, int(nth % {fan})), '') as before",
        f"array_join(slice(digests, int(nth % {fan}) + 2, {fan}), '') as after")


def fold_trees(nodes: DataFrame, fan: int = FAN) -> tuple[DataFrame, list[tuple[DataFrame, bool]]]:
    """Fold nodes ``(tree, nth, size, digest)`` to one per tree.

    ``nth`` counts a tree's nodes from 0 without gaps, ``size`` is their number.
    Returns the roots ``(tree, digest)`` and every level's nodes with their
    siblings, lowest first, each with whether the level is small.  A tree of one
    node is its own root.
    """
    levels, roots = [], []
    largest, total, trees = nodes.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*"), F.count_if(F.col("nth") == 0)).first()
    while True:
        roots.append(nodes.filter("size = 1").select("tree", "digest"))
        if largest <= 1:
            return reduce(DataFrame.union, reversed(roots)), levels
        largest = -(-largest // fan)
        several, small = nodes.filter("size > 1"), total <= SMALL_LEVEL
        level = _with_siblings(several.coalesce(1) if small else several, fan).checkpoint()
        total = total // fan + trees
        levels.append((level, small))
        nodes = level.filter(F.col("nth") % fan == 0).select(
            "tree", F.expr(f"nth div {fan}").alias("nth"), F.expr(f"(size + {fan - 1}) div {fan}").alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))


def with_proofs(nodes: DataFrame, levels: list[tuple[DataFrame, bool]], fan: int = FAN) -> DataFrame:
    """Add ``steps`` to nodes ``(tree, nth, ...)``: their siblings on every level up to the tree's root.

    The small levels at the top hand down their proofs in one task, and the
    result is written once.  Below, each level takes on the proofs of its
    parents, of which there are fewer, so long proofs hardly move.
    """
    none = F.array().cast(STEPS)
    above, above_small = None, False
    for level, small in reversed(levels):
        own = level.select("tree", "nth", F.array(F.struct("before", "after")).alias("own"))
        if small:
            own = own.coalesce(1)
        elif above_small:
            above = above.checkpoint()
        if level is levels[0][0]:
            # The nodes themselves, also those of trees without a level.
            own = nodes.join(own.hint("merge"), ["tree", "nth"], "left")
        if above is None:
            above = own.withColumn("steps", F.coalesce("own", none)).drop("own")
        else:
            parents = above.select("tree", F.col("nth").alias("parent"), F.col("steps").alias("more"))
            above = (own.withColumn("parent", F.expr(f"nth div {fan}")).join(parents.hint("merge"), ["tree", "parent"], "left")
                     .withColumn("steps", F.concat(F.coalesce("own", none), F.coalesce("more", none)))
                     .drop("parent", "own", "more"))
        if small:
            above = above.coalesce(1)  # else the next join would shuffle
        above_small = small
    return nodes.withColumn("steps", none) if above is None else above


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = LEAF_COLUMNS, id_col: str = "doc_id",
                   group_col: str = "source", fan: int = FAN, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(<id>, <group>, *keep, leaf, subroot, root, steps)`` for every row.

    Leaves ascend by id within their group, null ids first and equal ids by
    leaf; groups ascend by name in bytes, the null group first.  ``steps`` lists
    for each level the digests before and after the row's node in its run;
    ``fold(leaf, steps)`` gives the root.  Null values count as such and differ
    from empty ones.  Repeated rows are leaves of their own, and an empty table
    has an empty manifest.  ``keep`` names columns to pass on.
    """
    # A group's name with a mark in front, so that the null group is none of them and sorts first.
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit("-"))
    kept = F.struct(F.col(id_col).alias("row_id"), *[F.col(c) for c in keep]).alias("kept")
    work_dir(docs.sparkSession)
    leaves = docs.select(tree.alias("tree"), kept, leaf_hash(columns).alias("digest")).checkpoint()
    leaves = number_rows(leaves, ["tree"], ["kept.row_id", "digest"], "nth", "size").checkpoint()
    subroots, levels = fold_trees(leaves.select("tree", "nth", "size", "digest"), fan)
    groups = number_rows(subroots, [], ["tree"], "nth", "size").checkpoint()
    roots, top_levels = fold_trees(groups.select(F.lit("").alias("tree"), "nth", "size", "digest"), fan)
    root = roots.first()

    top = with_proofs(groups.select(F.lit("").alias("tree"), "nth", F.col("tree").alias("group"),
                                    F.col("digest").alias("subroot")), top_levels, fan)
    top = top.select(F.col("group").alias("tree"), "subroot", F.col("steps").alias("top_steps"))
    return (with_proofs(leaves, levels, fan).join(top, "tree")
            .select(F.col("kept.row_id").alias(id_col), F.expr("if(tree = '-', null, substr(tree, 2))").alias(group_col),
                    *[F.col("kept")[c].alias(c) for c in keep], F.col("digest").alias("leaf"), "subroot",
                    F.lit(root and root.digest).cast("string").alias("root"),
                    F.concat("steps", "top_steps").alias("steps")))

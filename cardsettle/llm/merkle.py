"""Digest every row of a table into one tree, so that a single root vouches for all of them.

Rows are leaves, in order of their id within their group. Groups of ``fanout`` neighbours become
one parent, level by level, until each group has one node; the groups' nodes form a last tree.
A level is a pivot: conditional aggregates put a parent's children into one column for each slot.
The columns in a row give the parent's digest, and all but a child's own give its siblings.
Whoever knows a row, its siblings up to the root and the root can check the row by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsettle.session import stored

FANOUT = 3
_PATH = "array<struct<left string, right string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields: each its length in UTF-8 bytes, ``:`` and the value as text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def siblings_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings on the way to the root, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(digest: Column, siblings: Column) -> Column:
    """The root that follows from a row's digest and its siblings."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _placed(nodes: DataFrame, order: list[str], label: str) -> DataFrame:
    """Add ``place``, a node's number from 0 in its ``tree`` in the given order, and ``size``, the tree's nodes.

    The nodes are sorted over all tasks, so a tree may be of any size; only the sizes of each
    task's runs are added up.
    """
    keys = ["tree", *order]
    rows = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()), label)
    task = F.shiftright("row", 33).alias("task")  # the upper bits of such an id
    runs = rows.groupBy("tree", task).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = rows.withColumn("task", task).join(runs, ["tree", "task"])
    return placed.select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", "node")


def _levels(nodes: DataFrame, fanout: int, label: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees from the lowest up, and each tree's last node.

    ``nodes`` have ``tree, place, size`` and ``node``, a struct with a ``digest``. A level has one
    row for each parent with its children in ``child_0``, ``child_1`` and so on. A tree that is
    down to one node passes it on unchanged.
    """
    levels = []
    widest = nodes.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        slot = F.col("place") % fanout
        children = [F.first(F.when(slot == k, F.col("node")), ignorenulls=True).alias(f"child_{k}") for k in range(fanout)]
        parent = F.expr(f"place div {fanout}").alias("place")
        level = stored(nodes.groupBy("tree", parent).agg(F.max("size").alias("size"), *children), f"{label}-{len(levels)}")
        together = F.sha2(F.concat_ws("", *[f"child_{k}.digest" for k in range(fanout)]), 256)
        digest = F.when(F.col("size") == 1, F.col("child_0.digest")).otherwise(together)
        nodes = level.select("tree", "place", F.ceil(F.col("size") / fanout).alias("size"), F.struct(digest.alias("digest")).alias("node"))
        levels.append(level)
        widest = -(-widest // fanout)
    return levels, nodes.select("tree", "place", "node.digest")


def _with_siblings(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``tree, place, node`` of the lowest level with what ``tops`` say of its tree and the ``siblings`` up to the root.

    ``tops`` have ``tree, place``, the ``siblings`` of a tree's last node, and ``above``.
    """
    for level in reversed(levels):
        digests = [F.coalesce(F.col(f"child_{k}.digest"), F.lit("")) for k in range(fanout)]

        def child(k: int) -> Column:
            own = F.struct(F.concat(F.lit(""), *digests[:k]).alias("left"), F.concat(F.lit(""), *digests[k + 1 :]).alias("right"))
            path = F.when(F.col("size") == 1, F.col("siblings")).otherwise(F.concat(F.array(own), F.col("siblings")))
            return F.struct((F.col("place") * fanout + k).alias("place"), F.col(f"child_{k}").alias("node"), path.alias("siblings"))

        found = level.join(tops.select("tree", "place", "siblings", "above"), ["tree", "place"])
        tops = found.select("tree", "above", F.inline(F.array(*[child(k) for k in range(fanout)]))).filter("node is not null")
    return tops


def manifest(
    table: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source", keep: Sequence[str] = (), fanout: int = FANOUT
) -> DataFrame:
    """``key``, the columns in ``keep``, ``leaf, subroot, root`` and ``siblings`` of each row.

    A row's ``leaf`` digests its ``columns``. ``subroot`` vouches for all rows of its ``group`` and
    ``root`` for the table. ``siblings`` lists for each level what stands left and right of the
    row's own node; see ``folded_root``.

    Null keys and groups come first. Rows with equal keys are ordered by their digests, so the
    root depends on the rows alone, repeated ones included. An empty table gives no rows.
    """
    kept = F.struct(*[F.col(f"`{name}`") for name in (key, *keep)])
    leaves = table.select(
        # In front of all others, and different from an empty name, is the group without one.
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{key}`").alias("key"),
        F.struct(row_digest(*[F.col(f"`{name}`") for name in columns]).alias("digest"), kept.alias("kept")).alias("node"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Texts are read once. Many copies of a row differ in their numbers, which spreads them.
    leaves = stored(leaves, "leaves").withColumn("digest", F.col("node.digest")).withColumnRenamed("row", "copy")
    levels, subroots = _levels(_placed(leaves, ["key", "digest", "copy"], "ordered-leaves"), fanout, "group-level")
    groups = subroots.select(F.lit(0).alias("tree"), F.struct("digest", F.col("tree").alias("group")).alias("node"), F.col("tree").alias("group"))
    placed = _placed(groups, ["group"], "ordered-groups")
    upper, roots = _levels(placed, fanout, "top-level")
    top = roots.first()
    root = F.lit(top.digest if top else None).cast("string")
    start = roots.select("tree", "place", F.array().cast(_PATH).alias("siblings"), F.lit("").alias("above"))
    if upper:
        subroots = _with_siblings(upper, start, fanout)
    else:
        subroots = placed.withColumn("siblings", F.array().cast(_PATH))
    tops = subroots.select(F.col("node.group").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings", F.col("node.digest").alias("above"))
    if levels:
        found = _with_siblings(levels, tops, fanout)
    else:  # no group has two rows
        found = leaves.select("tree", "node").join(tops, "tree")
    return found.select("node.kept.*", F.col("node.digest").alias("leaf"), F.col("above").alias("subroot"), root.alias("root"), "siblings")

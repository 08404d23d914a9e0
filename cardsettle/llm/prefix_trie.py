"""Merge conversations that start alike into one tree, and total each of its subtrees.

A node stands for the turns from the start up to one turn; conversations that share them share
the node. Totals move from the leaves up by time-forward processing: nodes are sorted by
level, deepest first, and each sends its totals to its parent through a priority queue, which
spills to disk and hands them over when the parent's turn comes. Few nodes have so many
conversations below them that their subtrees would overload a task. The subtrees under these
run in shards side by side; then the few themselves follow, starting from the shards' sums.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.session import stored

#: A node is large if it has more than this part of all conversations' turns. So there are
#: fewer large nodes than its inverse, whatever the conversations look like.
LARGE = 1 / 50_000
#: Messages that a queue holds in memory.
QUEUE_ITEMS = 200_000
ROOT = b""
_WORD = "[^\\x20\\x09-\\x0D]+"


class SpillingQueue:
    """A priority queue of ``(key, item)`` that keeps at most ``limit`` of them in memory.

    The rest lies sorted in files of the task's own, which end with it, like Spark's spills.
    """

    def __init__(self, limit: int = QUEUE_ITEMS):
        self.limit = limit
        self._heap: list[tuple[Any, int, Any]] = []
        self._heads: list[tuple[Any, int, Any, BinaryIO]] = []  # the next message of each file
        self._count = 0

    def push(self, key: Any, item: Any) -> None:
        self._count += 1
        heapq.heappush(self._heap, (key, self._count, item))
        if len(self._heap) > self.limit:
            self._spill()

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        for message in sorted(self._heap, key=lambda m: m[:2]):
            pickle.dump(message, file, pickle.HIGHEST_PROTOCOL)
        self._heap = []
        file.seek(0)
        self._refill(file)

    def _refill(self, file: BinaryIO) -> None:
        try:
            heapq.heappush(self._heads, (*pickle.load(file), file))
        except EOFError:
            file.close()

    def take(self, key: Any) -> Iterator[Any]:
        """Remove and return the items of ``key``, which no smaller key may precede."""
        while self._heap and self._heap[0][0] == key:
            yield heapq.heappop(self._heap)[2]
        while self._heads and self._heads[0][0] == key:
            _, _, item, file = heapq.heappop(self._heads)
            self._refill(file)
            yield item


def _turn_digests(turns: DataFrame) -> DataFrame:
    """Small rows instead of texts: ``conv_id, turn, digest, words``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return turns.filter("conv_id is not null").select(
        "conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words")
    )


_STEPS = "conv_id long, depth long, node binary, parent binary, words long, ends boolean"


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on each conversation's way from the root, from its turns in order.

    A node's name is a digest of its parent's name and its last turn.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("words", pa.int64()), ("ends", pa.bool_())])
    conversation, depth, node, last = None, 0, ROOT, None
    for batch in batches:
        rows = []
        for conv_id, digest, words in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if conv_id != conversation:
                if last:
                    rows.append((*last, True))
                conversation, depth, node = conv_id, 0, ROOT
                last = (conv_id, 0, ROOT, None, 0)
            if digest is None:  # it only says that the conversation exists
                continue
            rows.append((*last, False))
            depth, parent, node = depth + 1, node, hashlib.blake2b(node + digest.encode(), digest_size=16).digest()
            last = (conv_id, depth, node, parent, words)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*last, True), schema, strict=True)], schema=schema)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node`` and the SHA-256 of its comma-separated conversation ids, which come sorted."""
    names, current, digest = ["node", "ends_sha256"], None, hashlib.sha256()
    for batch in batches:
        found = []
        for node, conv_id in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if node == current:
                digest.update(b",%d" % conv_id)
                continue
            if current is not None:
                found.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(b"%d" % conv_id)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=names)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names=names)


_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_TOTALS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, outer binary"
)
_TOTALS_ARROW = pa.schema(
    [(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in _RESULT] + [("outer", pa.binary())]
)


def send_up(rows: Iterable[dict[str, Any]], queue: SpillingQueue | None = None) -> Iterator[tuple]:
    """Each node with the totals of its subtree, as a tuple of ``_TOTALS``.

    ``rows`` come deepest first and by ``node`` within a level, and name their ``parent``. A node
    whose parent isn't among them has an ``outer_conv``, the parent's conversation, unless it is
    the root. What such parents are to receive follows at the end, with ``outer`` set. ``children,
    leaves`` and ``saved`` of a row are what it has received already.
    """
    queue = queue or SpillingQueue()
    outside: dict[bytes, list[int]] = {}
    for row in rows:
        key = (-row["depth"], row["node"])
        children, leaves, saved = row["children"], row["leaves"], row["saved"] + (row["n_convs"] - 1) * row["words"]
        for child, n_leaves, n_saved in queue.take(key):
            children, leaves, saved = children + 1, leaves + n_leaves, saved + n_saved
            yield (*child[:2], row["conv_id"], *child[2:], None)
        leaves = leaves or 1
        own = (row["conv_id"], row["depth"], row["n_convs"], children, leaves, saved, row["ends_sha256"])
        if row["parent"] is None:
            yield (*own[:2], None, *own[2:], None)
        elif row["outer_conv"] is None:
            queue.push((-row["depth"] + 1, row["parent"]), (own, leaves, saved))
        else:
            yield (*own[:2], row["outer_conv"], *own[2:], None)
            total = outside.setdefault(row["parent"], [0, 0, 0])
            for k, amount in enumerate((1, leaves, saved)):
                total[k] += amount
    for parent, (children, leaves, saved) in outside.items():
        yield (None, None, None, None, children, leaves, saved, None, parent)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []

    def batch_of() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _TOTALS_ARROW, strict=True)], schema=_TOTALS_ARROW)

    for row in send_up(row for batch in batches for row in batch.to_pylist()):
        rows.append(row)
        if len(rows) == 10_000:
            yield batch_of()
            rows = []
    if rows:
        yield batch_of()


_NODE = ["conv_id", "depth", "node", "parent", "words", "n_convs", "ends_sha256"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, large: float = LARGE) -> DataFrame:
    """All nodes of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conv_id``, the smallest of those that share the node, and ``depth`` name a node;
    ``parent_conv_id`` belongs to its parent, null for the root at depth 0. ``n_convs`` share it,
    ``n_children`` follow it, ``n_leaves`` end its subtree, and ``saved_tokens`` are the words
    that the subtree spares by storing shared turns once. ``ends_sha256`` digests the ids of the
    conversations that end here, ascending and comma-separated.

    ``conversations`` lists ids that may have no turns; these end at the root. Null roles and
    texts count as empty; a null turn comes first; rows with equal turns follow each other in
    the order of their digests; rows without a conv_id are left out; no rows give no nodes.
    """
    rows = _turn_digests(turns)
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select("conv_id").distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").select(F.col("conv_id").cast("long"), "digest", "words")
    steps = stored(ordered.mapInArrow(_follow, _STEPS), "trie-steps")

    ends = steps.filter("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    counted = steps.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    digests = ends.mapInArrow(_end_digests, "node binary, ends_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    nodes = stored(counted.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).select(*_NODE), "trie-nodes")

    is_large = (F.col("depth") == 0) | (F.col("n_convs") > large * steps.count())
    top = stored(nodes.filter(is_large), "large-nodes")
    # At most 1 / large of them, so every task can hold them.
    parents = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("outer_conv")))
    inner = steps.join(F.broadcast(top.select("node")), "node", "left_anti")
    # Each conversation enters one shard, at its first node that isn't large.
    entries = inner.join(parents, "parent").select("conv_id", F.col("node").alias("shard"), "outer_conv")
    none = [F.lit(0).cast("long").alias(name) for name in ("children", "leaves", "saved")]
    outer = F.when(F.col("node") == F.col("shard"), F.col("outer_conv")).alias("outer_conv")
    light = nodes.filter(~is_large).join(entries, "conv_id").select("shard", *_NODE, outer, *none)
    order = [F.desc("depth"), F.asc("node")]
    below = stored(light.repartition("shard").sortWithinPartitions(*order).drop("shard").mapInArrow(_totals, _TOTALS), "trie-shards")

    received = below.filter("outer is not null").groupBy(F.col("outer").alias("node")).agg(
        F.sum("n_children").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    start = top.join(received, "node", "left").select(
        *_NODE, F.lit(None).cast("long").alias("outer_conv"), *[F.coalesce(name, F.lit(0)).alias(name) for name in ("children", "leaves", "saved")]
    )
    above = start.repartition(1).sortWithinPartitions(*order).mapInArrow(_totals, _TOTALS)
    return below.filter("outer is null").unionByName(above).select(*_RESULT)

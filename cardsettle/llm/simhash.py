"""Near-duplicate groups by SimHash fingerprints within a few differing bits.

Fingerprints are compared through a hierarchical index in Gray order: fingerprints with
similar bits stand together, the bits that neighbours share are kept once in the node above
them, and a search leaves a node as soon as the differences added up on the way are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.text import whole_rows
from cardsettle.operators.components import connected_components
from cardsettle.session import stored

BITS = 64
FAN = 4  # nodes under one node of the index
AT_ONCE = 1 << 17  # pairs of fingerprint and node that one search step expands


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text over its word shingles, as an unsigned number; no words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], 42) for s, e in zip(starts, last, strict=True)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, 4096):  # a very long text is counted in parts
        part = hashes[k : k + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` for each row of ``docs``; the fingerprint is kept as a signed long.

    A-Z count as a-z; words are split at white space; a text shorter than a shingle is one
    shingle; null and empty texts get fingerprint zero.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fp": fps.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fp long")


def _gray_rank(fps: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray sequence, where neighbours differ in one bit."""
    rank = fps.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _gray_index(fps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of the index over ``fps`` in Gray order, top first, each as ``bits, own``.

    A node covers ``FAN`` neighbours of the level below. ``bits`` are what all of them share
    and ``own`` marks the shared bits that its parent doesn't already hold.
    """
    every, some = fps, fps
    levels = [(fps, np.full(len(fps), ~np.uint64(0)))]
    while len(every) > 1:
        starts = np.arange(0, len(every), FAN)
        every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
        levels.append((every, ~(every ^ some)))
    for k, (bits, shared) in enumerate(levels[:-1]):
        levels[k] = bits, shared & ~np.repeat(levels[k + 1][1], FAN)[: len(bits)]
    return levels[::-1]


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair ``a, b``; ``group`` holds each member's smallest index so far."""
    while len(a):
        x, y = group[a], group[b]
        group[np.maximum(x, y)] = np.minimum(x, y)
        while (group[group] != group).any():
            group[:] = group[group]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]


def links_within(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within ``distance`` bits do.

    ``fps`` are different unsigned numbers. At most one link per fingerprint is returned.
    All fingerprints descend the index together. Each adds up the bits in which it differs
    from the nodes on its way and leaves a node, with all below it, once they are too many.
    """
    fps = fps[np.argsort(_gray_rank(fps))]
    levels = _gray_index(fps)
    group = np.arange(len(fps))
    pending = [(0, group.copy(), np.zeros(len(fps), np.int64), np.zeros(len(fps), np.uint8))]
    while pending:
        level, query, node, apart = pending.pop()
        if level == len(levels) - 1:
            _join_groups(group, query, node)
            continue
        if len(query) > AT_ONCE:  # bounds the memory of one step
            half = len(query) // 2
            pending += [(level, query[part], node[part], apart[part]) for part in (slice(half), slice(half, None))]
            continue
        level += 1
        bits, own = levels[level]
        below = (node[:, None] * FAN + np.arange(FAN)).ravel()
        query, apart = np.repeat(query, FAN), np.repeat(apart, FAN)
        # Each pair is met once, from its first member in Gray order.
        later = np.flatnonzero((below < len(bits)) & ((below + 1) * FAN ** (len(levels) - 1 - level) > query + 1))
        query, below, apart = query[later], below[later], apart[later]
        apart = apart + np.bitwise_count((fps[query] ^ bits[below]) & own[below])
        near = np.flatnonzero(apart <= distance)
        if len(near):
            pending.append((level, query[near], below[near], apart[near]))
    linked = np.flatnonzero(group != np.arange(len(fps)))
    return fps[linked], fps[group[linked]]


def _linker(distance: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by range; a range may reach over several batches."""
        current, held = None, []
        for batch in batches:
            ranges, fps = batch["range"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(ranges) else []
            for start, end in zip(starts, np.append(starts[1:], len(ranges)), strict=True):
                if ranges[start] != current:
                    yield from links(held)
                    current, held = ranges[start], []
                held.append(fps[start:end])
        yield from links(held)

    def links(held: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        if sum(map(len, held)) > 1:
            a, b = links_within(np.concatenate(held), distance)
            if len(a):
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return run


def _top(bits: Column, width: int) -> Column:
    """The first ``width`` bits of a long."""
    return F.shiftrightunsigned(bits, BITS - width) if width else F.lit(0).cast("long")


def _turned(bits: Column, by: int) -> Column:
    """``bits`` turned to the left, so that what stood ``by`` bits from the top comes first."""
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, BITS - by)) if by else bits


def near_links(fps: DataFrame, distance: int = 3, range_size: int = 1024, most: int = 1 << 20) -> DataFrame:
    """Links ``a, b`` that connect every two fingerprints within ``distance`` bits, directly or in steps.

    ``fps`` holds different fingerprints ``fp``. Cut into ``distance + 1`` parts, two near ones
    agree in at least one part. So there is one Gray order for each part, in which that part
    comes first, and each order is cut where the first bits change, into ranges of about
    ``range_size``. Every range is indexed and searched on its own.

    A range of more than ``most`` fingerprints is cut again: its members agree in the whole part
    and in one part of the remaining bits, or they meet in another order. No range is left out.
    """
    parts = distance + 1
    width = BITS // parts
    depth = min(width, max(0, fps.count() // range_size).bit_length())

    def key(number: int, bits: Column) -> Column:
        return F.shiftleft(bits, 5).bitwiseOR(F.lit(number))

    orders = [_turned(F.col("fp"), k * width) for k in range(parts)]
    ranges, finer = [], []
    rest = (BITS - width) // parts
    for k, order in enumerate(orders):
        ranges.append(key(k, _top(order, depth)))
        finer.append(F.array(*[
            key(parts + k * parts + j, F.shiftleft(_top(order, width), rest).bitwiseOR(_top(_turned(order, width + j * rest), rest)))
            for j in range(parts)
        ]))
    filed = fps.select("fp", F.explode(F.arrays_zip(F.array(*ranges).alias("range"), F.array(*finer).alias("finer"))).alias("at"))
    filed = filed.select("fp", "at.range", "at.finer")
    # At most (distance + 1) * 2 ** width ranges exist, so this list is small at any size.
    large = filed.groupBy("range").count().filter(F.col("count") > most).select("range", F.lit(True).alias("large"))
    cut = filed.join(F.broadcast(large), "range", "left").select(
        "fp", F.explode(F.when(F.col("large"), F.col("finer")).otherwise(F.array("range"))).alias("range")
    )
    ordered = cut.repartition("range").sortWithinPartitions("range").select("range", "fp")
    return ordered.mapInPandas(_linker(distance), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The group of each document: ``doc_id, fingerprint, component_id``.

    Documents link when their fingerprints differ in at most ``distance`` bits; a group holds
    all that are reachable over links and is named by its smallest doc_id. Equal fingerprints
    are compared once, however many documents share them. Texts without words share
    fingerprint zero and link like any others. Rows are judged one by one, so repeated rows
    give repeated results; a null doc_id names a group only where no member has another id.
    """
    if not 0 < distance <= 4:
        raise ValueError("distance must be between 1 and 4 bits")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "fingerprint-classes")
    roots = connected_components(near_links(classes.select("fp"), distance))
    named = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root")
    )
    groups = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component = named.join(groups, "root").select("fp", "component_id")
    return prints.join(component, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id; columns unchanged.

    Rows are told apart by a key of their own, not by doc_id: different texts all stay, also
    where they share an id or have none. A row without an id stays only if no other member of
    its group has one.
    """
    # The keys are written with the rows, as computing them again could number the rows anew.
    rows = stored(whole_rows(docs).select(F.monotonically_increasing_id().alias("key"), "row"), "keyed-rows")
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, distance)
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")

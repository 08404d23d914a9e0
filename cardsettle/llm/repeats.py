"""Remove long passages that occur more than once in a corpus, to the byte.

This sorts the suffixes of all texts by radix, most significant digit first and no deeper than
the least length of a passage. Whole groups are exactly the repeated windows; a suffix alone
in its group is unique and drops out. The first digit of a window is its 32 bytes with the
smallest hash, wherever they stand in it. Neighbouring windows mostly share these bytes, so a
single row stands for about 180 suffixes, and only rows at the edges of repeated passages are
split up for the next digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.session import stored

GRAM = 32
#: Windows whose place relative to their first digit falls into one block share the second digit.
BLOCK = 24
#: Bytes of a text that are sorted at a time; positions within them fit the low bits of a hash.
_PART = 1 << 20

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * _ODD[0]
    eight ^= eight >> np.uint64(31)
    n = len(data) - GRAM + 1
    total = np.zeros(n, np.uint64)
    for k, odd in enumerate(_ODD):
        total += eight[8 * k : 8 * k + n] * odd
    total ^= total >> np.uint64(29)
    return total * _ODD[1]


def first_digits(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(start, last, place, digit)`` of each run of windows that share their first digit's place."""
    width, low = length - GRAM + 1, np.uint64(_PART - 1)
    for offset in range(0, len(data) - length + 1, _PART - length):
        part = data[offset : offset + _PART - 1]
        if len(part) < length:
            return
        hashes = _gram_hashes(part)
        # The leftmost of equal grams counts, which depends on the window alone.
        ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.pad(ranked, (0, -len(ranked) % width), constant_values=~np.uint64(0)).reshape(-1, width)
        up_to = np.minimum.accumulate(blocks, axis=1).ravel()
        onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - length + 1
        place = (np.minimum(onward[:n], up_to[width - 1 : width - 1 + n]) & low).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        lasts = np.append(starts[1:], n) - 1
        places = place[starts]
        yield from zip(
            (starts + offset).tolist(), (lasts + offset).tolist(), (places + offset).tolist(), hashes[places].view(np.int64).tolist(), strict=True
        )


def _pack(data: pd.Series) -> pd.Series:
    """Texts compressed one by one, since whole texts are most of what the joins below move."""
    return data.map(zstandard.ZstdCompressor(level=1).compress)


def _unpack(packed: pd.Series) -> pd.Series:
    return packed.map(zstandard.ZstdDecompressor().decompress)


def _hash(data: bytes) -> int:
    """As a signed long."""
    value = xxhash.xxh3_64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """One row for each run of windows: ``key, start, last, place, digit, whole``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (key, start, last, place, digit, _hash(data[start : last + length]))
                for key, data in zip(batch["key"], batch["data"], strict=True)
                if len(data) >= length
                for start, last, place, digit in first_digits(data, length)
            ]
            yield pd.DataFrame(rows, columns=["key", "start", "last", "place", "digit", "whole"])

    return texts.mapInPandas(scan, "key long, start long, last long, place long, digit long, whole long")


def _sorted_by_digit(rows: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """The rows that repeat as a whole, and one row of each kind that has to be split further.

    ``rows`` have an ``id``, a ``digit`` and a hash of the ``whole`` content. Rows that share a
    digit but not all content may still share some windows. Where all of them repeat as a whole
    anyway, nothing is left to find.
    """
    kinds = stored(rows.groupBy("digit", "whole").agg(F.min("id").alias("id"), F.count("*").alias("n")), label)
    repeated = rows.join(kinds.filter("n > 1").select("digit", "whole"), ["digit", "whole"], "left_semi")
    mixed = kinds.groupBy("digit").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 and least = 1")
    return repeated, kinds.join(mixed, "digit", "left_semi").select("id")


def _contents(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes that the windows of each run cover: ``id, key, start, last, place, data``."""
    wanted = runs.groupBy("key").agg(F.collect_list(F.struct("id", "start", "last", "place")).alias("runs"))
    # Copies of a row, the id included, have one key, by which the rows already lie after the join.
    packed = texts.select("key", F.pandas_udf(_pack, "binary")("data").alias("packed")).join(wanted, "key").dropDuplicates(["key"])
    whole = packed.select("key", F.pandas_udf(_unpack, "binary")("packed").alias("data"), "runs")
    found = whole.select("key", "data", F.explode("runs").alias("run"))
    data = F.substring("data", (F.col("run.start") + 1).cast("int"), (F.col("run.last") - F.col("run.start") + length).cast("int"))
    return found.select("run.id", "key", "run.start", "run.last", "run.place", data.alias("data"))


def _blocks(contents: DataFrame, length: int) -> DataFrame:
    """The runs cut into blocks of windows: ``key, start, last, digit, whole`` and the run's ``run``.

    The digit is what all windows of a full block would have in common.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for run, key, start, last, place, data in batch[["id", "key", "start", "last", "place", "data"]].itertuples(index=False):
                for block in range((place - last) // BLOCK, (place - start) // BLOCK + 1):
                    near = place - block * BLOCK  # the block's last window, if the run has it
                    first, end = max(start, near - BLOCK + 1), min(last, near)
                    common = data[near - start : near - BLOCK + 1 - start + length]
                    rows.append((run, key, first, end, _hash(common), _hash(data[first - start : end - start + length])))
            yield pd.DataFrame(rows, columns=["run", "key", "start", "last", "digit", "whole"])

    return contents.mapInPandas(cut, "run long, key long, start long, last long, digit long, whole long")


def _windows(contents: DataFrame, blocks: DataFrame, length: int) -> DataFrame:
    """Every single window of ``blocks``: ``key, start, last, whole``."""
    parts = blocks.select(F.col("run").alias("id"), F.col("start").alias("from"), F.col("last").alias("to"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (key, k, k, _hash(data[k - start : k - start + length]))
                for key, start, data, first, end in batch[["key", "start", "data", "from", "to"]].itertuples(index=False)
                for k in range(first, end + 1)
            ]
            yield pd.DataFrame(rows, columns=["key", "start", "last", "whole"])

    return contents.join(parts, "id").mapInPandas(cut, "key long, start long, last long, whole long")


def _numbered(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` with an ``id`` that stays the same whenever they are read."""
    return stored(rows.withColumn("id", F.monotonically_increasing_id()), label)


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``key, start, last``: runs of positions where a string of ``length`` bytes starts that also starts elsewhere.

    ``texts`` has ``key`` and ``data``, its bytes. Runs may overlap.
    """
    runs = _numbered(_runs(texts, length), "window-runs")
    repeated, mixed = _sorted_by_digit(runs, "run-kinds")
    contents = stored(_contents(texts, runs.join(mixed, "id"), length), "run-contents")
    blocks = _numbered(_blocks(contents, length), "window-blocks")
    more, mixed = _sorted_by_digit(blocks, "block-kinds")
    windows = stored(_windows(contents, blocks.join(mixed, "id"), length), "windows")
    twice = windows.groupBy("whole").agg(F.count("*").alias("n")).filter("n > 1")
    last = windows.join(twice, "whole", "left_semi")
    return repeated.select("key", "start", "last").union(more.select("key", "start", "last")).union(last.select("key", "start", "last"))


def covered(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of half-open spans, as maximal spans in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1]))) if len(starts) else np.zeros(0, np.int64)
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], len(starts)) - 1].tolist(), strict=True)) if len(new) else []


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each text without its repeated passages: ``doc_id, n_bytes, removed, rest``.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere else in
    the table, in the same text or another; all occurrences go. ``removed`` lists the maximal
    spans of such bytes and ``rest`` holds the others. Null text counts as empty; repeated rows
    repeat each other; matches never reach over the end of a text.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), data.alias("data"))
    found = repeated_windows(texts.select("key", "data"), length)
    spans = found.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("last").alias("lasts"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_bytes, removed, rest = [], [], []
            unpack = zstandard.ZstdDecompressor().decompress
            for text, starts, lasts in zip(map(unpack, batch["packed"]), batch["starts"], batch["lasts"], strict=True):
                spans = covered(np.asarray(starts), np.asarray(lasts) + length) if starts is not None else []
                kept = zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)], strict=True)
                n_bytes.append(len(text))
                removed.append([{"start": start, "end": end} for start, end in spans])
                rest.append(b"".join(text[a:b] for a, b in kept))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": n_bytes, "removed": removed, "rest": rest})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed array<struct<start long, end long>>, rest binary"
    packed = texts.select("doc_id", "key", F.pandas_udf(_pack, "binary")("data").alias("packed"))
    return packed.join(spans, "key", "left").mapInPandas(remove, schema)


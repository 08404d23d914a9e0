"""Write a tokenised corpus as binary shards in a shuffled, reproducible training order.

Documents are encoded and packed end to end into sequences of equal length. A keyed
permutation gives every sequence its place in the training order, so no shuffle buffer or
stored order is needed: step k of the training reads record k, and a job resumes from any
step by seeking to ``k * stride``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsettle.llm.tokens import END_OF_TEXT, encoder, share_vocabulary
from cardsettle.session import stored, work_dir

ROUNDS = 4
#: Ends each record on disk: two zero bytes, one more token of id 0.
RECORD_END = "\0\0"


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def training_slot(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Permute 0..n-1: a Feistel network over the next even power of two, where numbers
    that leave the range walk on along their cycle until they are back in it."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64).tolist()
    slot, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        left, right = slot[open_] >> np.uint64(half), slot[open_] & low
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & low)
        slot[open_] = (left << np.uint64(half)) | right
        open_ = open_[slot[open_] >= n]
    return slot.astype(np.int64)


def common_tokens(docs: DataFrame, shared: Broadcast, max_bytes: int = 110_000) -> bytes:
    """Up to ``max_bytes`` of tokens from a few documents, as a dictionary for compressing others.

    It only makes what is stored and shuffled smaller, whichever documents it comes from.
    """
    few = docs.select(F.substring("text", 1, max_bytes).alias("text")).filter("text is not null").limit(200).collect()
    tokens = [encoder(shared).encode_to_numpy(row.text, disallowed_special=()).astype(np.uint16).tobytes() for row in few]
    return b"".join(tokens)[:max_bytes]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content.ljust(8, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def packed_sequences(docs: DataFrame, length: int, shared: Broadcast, common: Broadcast) -> DataFrame:
    """``part, place, n_tokens, data``: sequences of ``length`` tokens, compressed.

    Each document ends with the end-of-text id; one sequence per task is padded with it.
    Null and empty texts give no tokens.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(shared).encode_to_numpy
        squeeze = zstandard.ZstdCompressor(level=9, dict_data=_dictionary(common.value)).compress
        rest, place = np.array([], np.uint16), 0

        def rows(tokens: np.ndarray, sizes: list[int]) -> pd.DataFrame:
            data = [squeeze(record.tobytes()) for record in tokens.reshape(-1, length)]
            return pd.DataFrame({"place": range(place, place + len(data)), "n_tokens": sizes, "data": data})

        for batch in batches:
            parts = [rest]
            for text in batch["text"]:
                if text:
                    parts += [encode(text, disallowed_special=()).astype(np.uint16), np.array([END_OF_TEXT], np.uint16)]
            tokens = np.concatenate(parts)
            whole = len(tokens) // length
            yield rows(tokens[: whole * length], [length] * whole)
            rest, place = tokens[whole * length :], place + whole
        if len(rest):
            yield rows(np.pad(rest, (0, length - len(rest)), constant_values=END_OF_TEXT), [len(rest)])

    packed = docs.select("text").mapInPandas(pack, "place long, n_tokens int, data binary")
    return packed.select(F.spark_partition_id().alias("part"), "place", "n_tokens", "data")


def write_shards(
    docs: DataFrame, path: str, length: int = 1024, records_per_shard: int = 4096, seed: int = 1, vocabulary: str | None = None
) -> None:
    """Write the tokens of ``docs`` to ``path`` as shards in training order.

    A record is ``length`` little-endian 16-bit token ids and a closing 0. Every shard but the
    last holds ``records_per_shard`` records, and files sort by name in training order. The
    order depends on ``seed`` and on the table's layout in files. An empty table writes no
    records.
    """
    spark = docs.sparkSession
    shared = share_vocabulary(spark.sparkContext, vocabulary)
    common = spark.sparkContext.broadcast(common_tokens(docs, shared))
    sequences = stored(packed_sequences(docs, length, shared, common), "token-sequences")
    per_part = sequences.groupBy("part").agg(F.count("*").alias("n"))
    # One row per task of the step above.
    first = per_part.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    total = sequences.count()
    slot = F.pandas_udf(lambda index: pd.Series(training_slot(index.to_numpy(), total, seed)), "long")
    unpack = F.pandas_udf(
        lambda data: data.map(zstandard.ZstdDecompressor(dict_data=_dictionary(common.value)).decompress), "binary"
    )
    shards = max(1, -(-total // records_per_shard))
    placed = sequences.join(F.broadcast(first), "part").select(slot(F.col("first") + F.col("place")).alias("slot"), "data")
    # The shard number itself is the partition, so each task writes one whole shard.
    ordered = (
        placed.repartitionById(shards, (F.col("slot") / records_per_shard).cast("int"))
        .sortWithinPartitions("slot")
        .select(unpack("data").cast("string").alias("record"))
    )
    ordered.write.option("lineSep", RECORD_END).text(path)


def shard_index(spark: SparkSession, path: str, length: int = 1024) -> DataFrame:
    """What lies on disk: ``shard, file, first_slot, n_records, n_bytes, sha256`` per shard.

    ``first_slot`` is the training step whose record starts the file.
    """
    stride = 2 * length + len(RECORD_END)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    shards = files.select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("shard"), F.element_at(F.split("path", "/"), -1).alias("file"),
        F.col("length").alias("n_bytes"), F.sha2("content", 256).alias("sha256"),
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    n = (F.col("n_bytes") / stride).cast("long")
    return shards.select("shard", "file", F.coalesce(F.sum(n).over(before), F.lit(0)).alias("first_slot"), n.alias("n_records"), "n_bytes", "sha256")


def read_records(content: bytes, length: int = 1024) -> np.ndarray:
    """The records of a shard, or of any run of whole records, as rows of token ids."""
    return np.frombuffer(content, "<u2").reshape(-1, length + 1)[:, :length]

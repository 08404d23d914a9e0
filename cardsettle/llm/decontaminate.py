"""Find passages of benchmark items in documents by a prefix-filtered join.

Every item is cut into windows of consecutive words, and every window into shingles of three
words. A document that holds a window holds all of its shingles, so one of them is enough to
look it up: the one that documents hold least often. Documents and windows are joined on this
shingle, pairs whose window would reach over an end of the document fall away, and the others
are compared word for word.

Neither side is ever held whole. What every task gets is a bit table of fixed size that tells
which shingles cannot belong to the benchmark; a larger benchmark only lets more of them pass
to the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle.llm.text import whole_rows
from cardsettle.session import stored

# Bytes of UTF-8 text: A-Z become a-z, other ASCII characters but a-z and 0-9 part words.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

SHINGLE_WORDS = 3
#: The bit table has 2 to this power bits: 8 MB.
TABLE_BITS = 26
# Spark's bitmap functions number bits from 1 and keep so many in one value.
_BITMAP_BITS = 32768


def words_in(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` words. Different runs may share one; the words decide later."""
    n = max(0, len(word_hashes) - size + 1)
    mixed = np.full(n, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ word_hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id, passage, n, shingles`` for every window of every item; a shorter item is one window."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                words = words_in(text)
                if not words:
                    continue
                n = min(window, len(words))
                size = min(SHINGLE_WORDS, n)
                shingles = shingle_hashes(_hashes(words), size)
                starts = range(len(words) - n + 1)
                yield pd.DataFrame(
                    {
                        "item_id": item,
                        "passage": [b" ".join(words[k : k + n]).decode("utf-8", "surrogatepass") for k in starts],
                        "n": n,
                        "shingles": [shingles[k : k + n - size + 1] for k in starts],
                    }
                )

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInPandas(cut, "item_id string, passage string, n int, shingles array<long>")


def _bit_table(shingles: DataFrame, bits: int) -> np.ndarray:
    """One bit for each value that the first ``bits`` bits of a ``shingle`` can have; set ones occur."""
    place = F.shiftrightunsigned("shingle", 64 - bits) + 1
    parts = shingles.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((max(1, (1 << bits) // _BITMAP_BITS), _BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():  # never more than the table's own size
        table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _may_occur(table: np.ndarray, shingles: np.ndarray, bits: int) -> np.ndarray:
    place = shingles.view(np.uint64) >> np.uint64(64 - bits)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _shingle_counts(docs: DataFrame, shingles: DataFrame, sizes: list[int], bits: int) -> DataFrame:
    """``shingle, n_found``: how often documents hold each shingle that the benchmark may have."""
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(shingles, bits))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [np.empty(0, np.int64)]
            for text in batch["text"]:
                hashes = _hashes(words_in(text))
                for size in sizes:
                    own = shingle_hashes(hashes, size)
                    held.append(own[_may_occur(table.value, own, bits)])
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            yield pd.DataFrame({"shingle": shingles, "n_found": n})

    found = docs.select("text").filter("text is not null").mapInPandas(count, "shingle long, n_found long")
    return found.groupBy("shingle").agg(F.sum("n_found").alias("n_found"))


def _rarest_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """``passage, n, shingle, offset``: the shingle to look each window up by; windows that no document can hold are left out."""
    places = windows.select("passage", "n", F.posexplode("shingles").alias("offset", "shingle"))
    rarity = F.struct(F.coalesce("n_found", F.lit(0)).alias("n_found"), "shingle", "offset")
    first = places.join(counts, "shingle", "left").groupBy("passage", "n").agg(F.min(rarity).alias("first"))
    return first.filter("first.n_found > 0").select("passage", "n", "first.shingle", "first.offset")


def _search(spark: SparkSession, prefixes: DataFrame, sizes: list[int], window: int, bits: int) -> Callable[[Column], Column]:
    """A function of a text: its number of words, and the places of shingles that windows are looked up by.

    Each place comes with the words ``around`` it that a window could cover, ``window - 1`` before it at most.
    """
    table = spark.sparkContext.broadcast(_bit_table(prefixes, bits))

    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_in(text)
            hashes = _hashes(words)
            shingles, places = [], []
            for size in sizes:
                own = shingle_hashes(hashes, size)
                met = np.flatnonzero(_may_occur(table.value, own, bits))
                shingles += own[met].tolist()
                places += met.tolist()
            around = [b" ".join(words[max(0, p - window + 1) : p + window]).decode("utf-8", "surrogatepass") for p in places]
            rows.append((len(words), shingles, places, around))
        return pd.DataFrame(rows, columns=["n_words", "shingle", "place", "around"])

    return F.pandas_udf(search, "n_words long, shingle array<long>, place array<int>, around array<string>")


def _text_key(text: Column) -> Column:
    """Equal texts have equal matches, so these are found and kept by text, not by row."""
    return F.sha2(text, 256)


def _searched(docs: DataFrame, windows: DataFrame, window: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """The columns of ``docs`` but its text, with ``text_key`` and ``n_words``; and every window found.

    The second table has ``text_key, start, n, passage``, once for equal texts.
    """
    distinct = windows.dropDuplicates(["passage"])
    sizes = [r.size for r in distinct.select(F.least("n", F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()]
    counts = _shingle_counts(docs, distinct.select(F.explode("shingles").alias("shingle")), sizes, bits)
    prefixes = stored(_rarest_shingles(distinct, counts), "window-prefixes")
    search = _search(docs.sparkSession, prefixes, sizes, window, bits)
    others = [name for name in docs.columns if name != "text"]
    rows = stored(docs.select(*others, _text_key(F.col("text")).alias("text_key"), search(F.col("text")).alias("found")), "searched-texts")

    places = rows.select("text_key", F.explode(F.arrays_zip("found.shingle", "found.place", "found.around")).alias("at"))
    met = places.select("text_key", "at.*").join(prefixes, "shingle")
    start, first = F.col("place") - F.col("offset"), F.greatest(F.col("place") - (window - 1), F.lit(0))
    held = F.array_join(F.slice(F.split("around", " "), F.greatest(start - first + 1, F.lit(1)), F.col("n")), " ")
    found = met.filter(start >= 0).filter(held == F.col("passage")).select("text_key", start.alias("start"), "n", "passage").distinct()
    return rows.select(*others, "text_key", "found.n_words"), stored(found, "passages-found")


def _words_covered(spans: Column) -> Column:
    """Words inside any of the spans ``(start, n)``, which are in order."""
    at = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))

    def add(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["n"]
        new = F.greatest(end - F.greatest(span["start"], so_far["reach"]), F.lit(0))
        return F.struct((so_far["total"] + new).alias("total"), F.greatest(end, so_far["reach"]).alias("reach"))

    return F.aggregate(spans, at, add, lambda last: last["total"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, table_bits: int = TABLE_BITS) -> DataFrame:
    """Benchmark passages in each document: ``doc_id, n_words, n_hit, items, contaminated``.

    ``n_hit`` counts the words inside any occurrence of ``window`` consecutive item words;
    shorter items count as one window. Null and empty texts and items have no words and
    match nothing; repeated items count under each of their ids, items without an id are
    searched but not named; each row of ``docs`` gives one row.
    """
    windows = stored(item_windows(benchmark, window), "item-windows")
    rows, found = _searched(docs.select("doc_id", "text"), windows, window, table_bits)
    hits = found.groupBy("text_key").agg(_words_covered(F.array_sort(F.collect_set(F.struct("start", "n")))).alias("n_hit"))
    owners = windows.select("passage", "item_id").distinct()
    named = found.select("text_key", "passage").distinct().join(owners, "passage")
    items = named.groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    # Written first, so that the join below knows whether the matches are few enough to broadcast.
    matches = stored(hits.join(items, "text_key"), "benchmark-matches")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(matches, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, table_bits: int = TABLE_BITS) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, columns unchanged.

    Rows with a null or empty text stay, repeated rows stay or go together, and an empty
    benchmark drops nothing.
    """
    windows = stored(item_windows(benchmark, window), "item-windows")
    _, found = _searched(docs.select("text"), windows, window, table_bits)
    rows = whole_rows(docs).withColumn("text_key", _text_key(F.col("row.text")))
    return rows.join(found.select("text_key"), "text_key", "left_anti").select("row.*")

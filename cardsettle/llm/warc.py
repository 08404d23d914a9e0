"""Write web pages to WARC archives and read archives back, in parallel within each file.

A reader that starts in the middle of an archive sees record headers, but a page may contain
text that looks like one. So every place where a header could start is only a candidate that
names its successor by its length. Following these from the start of the file reaches the true
records and no others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsettle.session import stored

MAGIC = "WARC/1.0\r\n"
BLANK_LINE = "\r\n\r\n"
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_PIECE = ["file", "block", "place"]


def _header(name: str, value: Column) -> Column:
    """One header line; a null value leaves the line out."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _with_first_copies(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, the largest id with the same payload, where that is another page."""
    large = F.col("payload_bytes") >= revisit_bytes
    copies = pages.filter(large).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
    copies = stored(copies.filter("n > 1").drop("n"), "stored-payloads")
    # Small pages stay out of the join.
    joined = pages.filter(large).join(copies, "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("stored_id"), F.col("stored_id"))
    return joined.withColumn("refers_to", refers_to).drop("stored_id").unionByName(
        pages.filter(~large).withColumn("refers_to", F.lit(None).cast("long"))
    )


def write_archives(
    pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES, date: str = "1970-01-01T00:00:00Z", compression: str = "gzip"
) -> None:
    """Write one record for each row of ``pages(page_id, url, html)`` to archives in ``path``.

    Of equal payloads of at least ``revisit_bytes``, that with the largest page_id is written
    as a response and the others as revisits that name it. Null html is an empty payload; a
    null url gets no target line; a row without an id is a response without a number; repeated
    rows give repeated records. Each archive is one stream in the given ``compression``.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), F.regexp_replace("url", "[\\x00-\\x20\\x7F]", "").alias("url"), html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"), F.sha1(html.cast("binary")).alias("digest"),
    )
    rows = _with_first_copies(rows, revisit_bytes)
    revisit = F.col("refers_to").isNotNull()
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: <urn:page:%s>\r\n", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("Payload-Length", F.col("payload_bytes")),
        F.lit("Content-Type: text/html\r\n"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string"), F.lit(BLANK_LINE)),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    rows.select(record.alias("record")).write.option("lineSep", BLANK_LINE).option("compression", compression).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut before every possible header; ``place`` orders the pieces of a block."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("piece"),
        F.substring_index("value", BLANK_LINE, 1).alias("head"),
    )


def _field(name: str) -> Column:
    """A header's value, or null."""
    found = F.regexp_extract("head", f"(?im)^{name}: *([^\\r\\n]*)", 1)
    return F.when(found != "", found)


def records_by_piece(rows: pd.DataFrame) -> np.ndarray:
    """For each piece of one archive, in order, the piece that starts its record (-1: before the first).

    ``rows`` has ``n_bytes`` of each piece and ``skip``, the bytes from its header to the next
    record's, 0 where it holds no header. Known records double with each jump.
    """
    n = len(rows)
    start = np.concatenate(([0], np.cumsum(rows["n_bytes"].to_numpy() + len(MAGIC))))[:n]
    start[1:] -= len(MAGIC)  # the first piece follows no magic
    end = int(start[-1] + rows["n_bytes"].iloc[-1] + len(MAGIC) * (n > 1))
    goal = start + rows["skip"].to_numpy()
    # Candidates point to the one that starts at their goal; n is the end, n + 1 nowhere.
    found = np.searchsorted(start[1:], goal) + 1
    exact = (found < n) & (start[np.minimum(found, n - 1)] == goal) & (rows["skip"].to_numpy() > 0)
    jump = np.append(np.where(exact, found, np.where((goal == end) & (rows["skip"].to_numpy() > 0), n, n + 1)), [n, n + 1])
    reached = np.zeros(n + 2, bool)
    reached[min(1, n)] = n > 1
    while not reached[jump[reached]].all():
        reached[jump[reached]] = True
        jump = jump[jump]
    if reached[n + 1]:
        raise ValueError("the archive is damaged: a record does not end where another starts")
    return np.maximum.accumulate(np.where(reached[:n], np.arange(n), -1))


def _joined_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces of records that hold a false header: their key and ``first``, the record's first place."""
    skip = F.octet_length("head") + F.lit(len(MAGIC) + 2 * len(BLANK_LINE)) + _field("Content-Length").cast("long")
    sizes = pieces.select(
        *_PIECE, F.octet_length("piece").cast("long").alias("n_bytes"),
        F.when(F.octet_length("head") < F.octet_length("piece"), F.coalesce(skip, F.lit(0))).otherwise(0).cast("long").alias("skip"),
    )

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "place"], ignore_index=True)
        first = records_by_piece(rows)
        together = np.bincount(first[first >= 0], minlength=len(rows))
        many = (first >= 0) & (together[first] > 1)
        owner = rows.iloc[first[many]]
        return rows.loc[many, _PIECE].assign(first_block=owner["block"].to_numpy(), first=owner["place"].to_numpy())

    schema = "file string, block long, place long, first_block long, first long"
    return sizes.groupBy("file").applyInPandas(follow, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``: ``record_type, record_id, target_uri, refers_to,
    payload_digest, payload_length, payload``.

    Payloads are exact bytes; fields that a record lacks are null; an empty archive gives no
    rows and a damaged one fails. Large uncompressed archives are read in blocks. A task
    holds one payload at a time, and of one archive 50 bytes for each record.
    """
    pieces = _pieces(spark, path)
    joined = stored(_joined_pieces(pieces), "joined-pieces")
    single = pieces.join(joined, _PIECE, "left_anti").select("head", F.col("piece").cast("binary").alias("piece"))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "piece")))
    # The magic between the pieces was cut away and belongs to the payload.
    whole = F.array_join(F.transform("parts", lambda part: part["piece"]), MAGIC)
    several = pieces.join(joined, _PIECE).groupBy("file", "first_block", "first").agg(parts.alias("parts")).select(
        F.substring_index(F.col("parts")[0]["piece"], BLANK_LINE, 1).alias("head"), whole.cast("binary").alias("piece")
    )
    payload = F.substring(
        F.col("piece"), F.octet_length("head") + len(BLANK_LINE) + 1, _field("Content-Length").cast("int")
    )
    return single.union(several).filter("octet_length(piece) > 0").select(
        _field("WARC-Type").alias("record_type"), _field("WARC-Record-ID").alias("record_id"), _field("WARC-Target-URI").alias("target_uri"),
        _field("WARC-Refers-To").alias("refers_to"), _field("WARC-Payload-Digest").alias("payload_digest"),
        _field("Payload-Length").cast("long").alias("payload_length"), payload.alias("payload"),
    )


def page_number(record_id: str) -> Column:
    """The page_id in a record id that ``write_archives`` gave."""
    return F.expr(f"try_cast(regexp_extract({record_id}, '^<urn:page:(-?[0-9]+)>$', 1) as bigint)")

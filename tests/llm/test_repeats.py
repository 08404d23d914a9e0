"""Repeated passages against a plain scan of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsettle.llm import repeats


def _plain(texts, length):
    """Maximal spans of bytes inside a string of ``length`` bytes that starts twice."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    spans = []
    for d in data:
        hit = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                hit[k : k + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], hit))))
        spans.append(list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)))
    return data, spans


def _random_texts(seed, length):
    """Texts that share passages of all lengths around the limit, in changing surroundings."""
    rng = random.Random(seed)
    letters = "abcdefgh é漢"
    fresh = lambda n: "".join(rng.choices(letters, k=n))
    shared = [fresh(rng.randrange(length // 2, 3 * length)) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage)) if rng.random() < 0.5 else 0
            parts += [passage[cut:] if rng.random() < 0.5 else passage[: len(passage) - cut], fresh(rng.choice([0, 1, 30, 200]))]
        texts.append("".join(parts))
    return texts


def _check(spark, texts, length):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, data string").repartition(3)
    data, spans = _plain(texts, length)
    rows = repeats.without_repeats(docs, length).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        assert [tuple(s) for s in row.removed] == spans[row.doc_id], row.doc_id
        kept = np.ones(row.n_bytes, bool)
        for start, end in spans[row.doc_id]:
            kept[start:end] = False
        assert bytes(row.rest) == bytes(np.frombuffer(data[row.doc_id], np.uint8)[kept])


@pytest.mark.parametrize("seed,length", [(1, 64), (2, 100), (3, 400)])
def test_equals_a_plain_scan(spark, seed, length):
    _check(spark, _random_texts(seed, length), length)


def test_odd_texts(spark):
    line = "The same line again and again. " * 3
    _check(spark, [None, "", "a" * 99, "a" * 100, "a" * 101, "ab" * 80, line * 5, "x" + line, line[:-1], "b" * 100, "0" + "b" * 99], 100)


def test_long_texts_are_sorted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_PART", 512)
    for texts in (_random_texts(4, 100), ["q" * 3000, "q" * 99]):
        data = [t.encode() for t in texts]
        for d in data:
            runs = list(repeats.first_digits(d, 100))
            assert sorted({k for start, last, _, _ in runs for k in range(start, last + 1)}) == list(range(max(0, len(d) - 99)))


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(9).choices("abcdefg ", k=150))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + "!"), (None, None)], "doc_id long, text string")
    rows = repeats.without_repeats(docs, 100).collect()
    assert sorted(bytes(r.rest) for r in rows) == [b"", b"", b"", b"!"]
    assert repeats.without_repeats(docs.limit(0), 100).count() == 0


def test_contents_are_not_moved_again_to_drop_copies(spark):
    texts = spark.createDataFrame([(1, b"a" * 200), (1, b"a" * 200), (2, b"b" * 300)], "key long, data binary")
    runs = spark.createDataFrame([(7, 1, 0, 50, 20), (8, 2, 10, 90, 40)], "id long, key long, start long, last long, place long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        contents = repeats._contents(texts, runs, 100)
        after_join = contents._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[0]
        assert "Exchange" not in after_join
        assert sorted((r.id, len(r.data)) for r in contents.collect()) == [(7, 150), (8, 180)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_texts_are_moved_compressed(spark):
    docs = spark.createDataFrame([(k, f"{k} and the same words again. " * 40) for k in range(5)], "doc_id long, text string")
    texts = docs.select(F.col("doc_id").alias("key"), F.col("text").cast("binary").alias("data"))
    runs = spark.createDataFrame([(7, 1, 0, 50, 20)], "id long, key long, start long, last long, place long")
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for moving in (repeats._contents(texts, runs, 100), repeats.without_repeats(docs, 100)):
            plan = moving._jdf.queryExecution().explainString(formatted)
            moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
            assert any("packed#" in columns for columns in moved)
            assert not any("data#" in columns or "text#" in columns for columns in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

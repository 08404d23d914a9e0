"""Token counts, token shards and the mix of domains on small made-up corpora."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cardsettle.llm import mixing, token_counts, token_shards
from cardsettle.llm.tokens import END_OF_TEXT, _encoding, vocabulary_file

TEXTS = [None, "", "a", "Hello wörld 漢字", "<|endoftext|>", "the same " * 50, "the same " * 50, "x" * 5000]


def _tokens(text):
    with open(vocabulary_file(), "rb") as file:
        return _encoding(file.read()).encode_ordinary(text or "")


def test_histogram_answers_every_limit(spark):
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    lengths = [len(_tokens(t)) for t in TEXTS]
    histogram = token_counts.length_histogram(docs)
    rows = histogram.collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.n_docs == lengths.count(r.n_tokens) and r.docs_over == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths) and r.tokens_total == sum(lengths)
        assert r.doc_share == sum(n <= r.n_tokens for n in lengths) / len(lengths)
    for limit in (0, 1, 7, 10**6):
        assert token_counts.truncated_total(histogram, limit) == sum(min(n, limit) for n in lengths)
    assert token_counts.length_histogram(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_training_slots_are_a_permutation(n):
    assert sorted(token_shards.training_slot(np.arange(n), n, 5).tolist()) == list(range(n))


def test_shards_hold_every_token_once(spark, scratch):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string").coalesce(1)
    token_shards.write_shards(docs, f"{scratch}/shards", length=16, records_per_shard=8)
    index = token_shards.shard_index(spark, f"{scratch}/shards", length=16).orderBy("shard").collect()
    files = {r.path.rsplit("/", 1)[-1]: r.content for r in spark.read.format("binaryFile").load(f"{scratch}/shards/part-*").collect()}
    records = np.concatenate([token_shards.read_records(files[r.file], 16) for r in index if r.n_records])
    assert all(r.n_records == 8 for r in index[:-1]) and [r.first_slot for r in index] == [8 * k for k in range(len(index))]
    stream = [t for text in TEXTS if text for t in [*_tokens(text), END_OF_TEXT]]
    order = token_shards.training_slot(np.arange(len(records)), len(records), 1)
    got = records[order].ravel().tolist()
    assert got[: len(stream)] == stream and set(got[len(stream) :]) <= {END_OF_TEXT}


def _domains(n):
    rng = random.Random(8)
    vocabulary = {"x": ["red", "green", "blue", "pink"], "y": ["one", "two", "six", "ten"], "z": ["up", "down", "left", "far"]}
    rows = []
    for k in range(n):
        name = "x" if k % 10 < 7 else "y" if k % 10 < 9 else "z"
        rows.append((k, " ".join(rng.choices(vocabulary[name], k=rng.randrange(5, 60))), name, 0.0))
    return rows


def test_mix_meets_its_targets(spark):
    rows = _domains(900)
    docs = spark.createDataFrame(rows + [(9000, None, "x", 0.0), (9001, "", None, None)], "doc_id long, text string, lang string, rate double")
    labels = spark.createDataFrame([(k,) for k in range(0, 900, 3)], "doc_id long")
    targets = {"x": 12_000.0, "y": 9_000.0, "z": 5_000.0}
    rates = mixing.document_rates(docs, labels, "lang", targets, least_rate=0.0).collect()
    assert len(rates) == 902 and all(r.rate >= 0 and abs(sum(r.shares.values()) - 1) < 1e-9 for r in rates)
    names = {row[0]: row[2] for row in rows}
    assert sum(max(r.shares, key=r.shares.get) == names[r.doc_id] for r in rates if r.doc_id in names) >= 0.97 * 900
    for domain, target in targets.items():
        assert abs(sum(r.rate * r.n_words * r.shares[domain] for r in rates) - target) <= 0.01 * target
    copies = mixing.mixed(docs, labels, "lang", targets, least_rate=0.0)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r.copies for r in rates)


def test_large_domains_shrink_to_their_share(spark):
    docs = spark.createDataFrame(_domains(900), "doc_id long, text string, lang string, rate double")
    labels = spark.createDataFrame([(k,) for k in range(0, 900, 3)], "doc_id long")
    wanted = {"x": 0.4, "y": 0.35, "z": 0.25}
    rates = mixing.document_rates(docs, labels, "lang", least_rate=0.0, shares=wanted).collect()
    total = sum(r.n_words for r in rates)
    for domain, share in wanted.items():
        assert abs(sum(r.rate * r.n_words * r.shares[domain] for r in rates) - share * total) <= 0.01 * share * total
    with pytest.warns(UserWarning, match="off its targets.* x has"):
        mixing.document_rates(docs, labels, "lang", {"x": 1000.0, "y": 9000.0, "z": 5000.0})


def test_mix_without_labels_changes_nothing(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long")
    assert [r.copies for r in mixing.document_rates(docs, labels).collect()] == [1, 1, 1]
    assert mixing.mixed(docs, labels).count() == 3
    assert mixing.mixed(docs.limit(0), labels).count() == 0

"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import random
import re

import pytest

from cardsettle.llm import decontaminate


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _plain(text, items):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        own = _words(passage)
        n = min(10, len(own))
        windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words) - n + 1):
            if n and tuple(words[k : k + n]) in windows:
                hit.update(range(k, k + n))
                found.add(item)
    return len(words), len(hit), sorted(found), bool(hit)


@pytest.mark.parametrize("table_bits", [26, 4])  # so small a table lets every shingle pass
def test_equals_a_plain_search(spark, table_bits):
    rng = random.Random(6)
    draw = lambda n: " ".join(rng.choices(["a", "b", "Ünit", "c-d", "e", "7"], k=n))
    items = [(f"i{k}", draw(rng.choice([3, 9, 10, 14, 30]))) for k in range(12)]
    items += [("none", ""), ("null", None), ("i0", draw(12)), ("twin", items[1][1])]
    texts = [None, "", "A"] + [f"{draw(rng.randrange(9))}. {rng.choice(items)[1] or ''}! {draw(rng.randrange(9))}" for _ in range(80)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in decontaminate.benchmark_matches(docs, benchmark, 10, table_bits).collect():
        assert (r.n_words, r.n_hit, r.items, r.contaminated) == _plain(texts[r.doc_id], items), texts[r.doc_id]
    clean = [k for k, t in enumerate(texts) if not _plain(t, items)[3]]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark, 10, table_bits).collect()) == clean


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert [r.n_hit for r in decontaminate.benchmark_matches(docs, benchmark).collect()] == [0, 0]
    assert decontaminate.benchmark_matches(docs.limit(0), benchmark).count() == 0

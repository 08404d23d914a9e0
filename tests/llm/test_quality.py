"""Counts of the quality rules against a plain word-by-word computation."""

from __future__ import annotations

import random
import re

from cardsettle.llm import quality

PROSE = "the cat sat on a mat and it was warm for all of us in the old house by the sea "


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    n_repeat = len(repeated)
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), n_repeat, failed


def _texts():
    rng = random.Random(2)
    parts = ["a", "the", "über", "x#", "\n", "\n", " ", "\t", "\x0b", "\xa0", "漢字😀", "|", "\r\n", "no", "\x1c"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)]
    return [None, "", " \n ", PROSE, PROSE * 2, "w " * 3000, "one two three four five " * 2, "a\nb\na\nb\na", *texts]


def test_counts_equal_a_plain_computation(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, words int")
    for r in quality.assess(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == _counts(texts[r.doc_id]), repr(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_good_rows_stay_as_they_are(spark):
    rows = [(1, PROSE, 5), (1, PROSE, 5), (None, PROSE, None), (2, None, 1), (3, "# $ % " * 9, 1), (4, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    assert sorted(map(tuple, quality.keep_good(docs).collect()), key=str) == sorted(rows[:3], key=str)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0

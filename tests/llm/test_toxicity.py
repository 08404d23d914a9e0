"""Held-out accuracy of the toxicity classifier on made-up insults in made-up prose."""

from __future__ import annotations

import random

from cardsettle.llm import toxicity

INSULTS = ["stupid", "moron", "trash", "worthless"]


def _texts(n, seed):
    rng = random.Random(seed)
    parts = ["the", "er", "on", "ing", "at", "re", "st", "ed", "or", "en", "ti", "sh"]
    rows = []
    for k in range(n):
        toxic = k % 4 == 0
        words = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
        if toxic:
            for _ in range(2 + len(words) // 25):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", ".", ","]))
        rows.append((k, " ".join(words).capitalize(), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = _texts(1600, 3)
    docs = spark.createDataFrame([(k, text, "x") for k, text, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in rows if k % 5], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, labels).collect()}
    held = [(scores[k] >= 0.5, bool(toxic)) for k, _, toxic in rows if k % 5 == 0]
    assert sum(got == want for got, want in held) >= 0.97 * len(held)
    assert all(0 <= s <= 1 for s in scores.values())


def test_odd_rows_and_whole_texts(spark):
    rows = _texts(800, 4)
    late = "the ating " * 3000 + "stupid moron trash " * 700  # only the end is toxic
    odd = [(9001, None), (9002, ""), (9003, late), (9003, late), (None, "x\0\0y" * 50), (9004, "\t" * 5000)]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string")
    labels = [(k, toxic) for k, _, toxic in rows] + [(9001, 1), (9002, 0), (5, 0), (5, 1), (None, 1), (7, None)]
    got = toxicity.toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(got) == 806
    scores = {r.doc_id: r.score for r in got}
    assert scores[9001] == scores[9002] < 0.5 < scores[9003]


def test_labels_of_one_class(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, share in (([(1, 1)], 1.0), ([(1, 0)], 0.0), ([], 0.0)):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert [r.score for r in toxicity.toxicity(docs, table).collect()] == [share, share]
    assert toxicity.toxicity(docs.limit(0), table).count() == 0


def test_one_toxic_paragraph_in_a_long_text(spark):
    rows = _texts(1600, 5)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(k, toxic) for k, _, toxic in rows], "doc_id long, toxic int"))
    ordinary = [" ".join(text for k, text, toxic in _texts(160, seed) if not toxic)[:20_000] for seed in range(6, 26)]
    paragraph = " the on ing stupid moron ating trash at worthless er moron stupid sted tion trash trash en worthless er "
    within = [text[:9000] + paragraph + text[9000:] for text in ordinary]
    assert sum(model.score(within) >= 0.5) >= 16
    assert sum(model.score(ordinary) >= 0.5) <= 1

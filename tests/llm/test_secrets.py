"""Pattern findings against a plain scan, and the network on forms the patterns do not know.

All keys, passwords and tokens here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from cardsettle.llm import secrets

from ..conftest import data_root

ODD_TEXTS = [
    None,
    "",
    "secret=token:abcdefg",
    "PassWord : 'hunter22' and API-KEY=zzz, api_key = \"abc123\" apikey:=x",
    "ſecret=abcdefgh toKen=abcdefgh",  # a long s and a Kelvin sign are other letters
    "AKIA" + "X" * 15 + " AKIA" + "Y" * 16 + " xAKIAAKIA" + "0" * 20,
    "漢字😀 token = \"" + "0123456789abcdef" * 3 + "\" ende",
    "f" * 23 + "g" + "a" * 24 + "/" + "0" * 30,
    "deadbeef" * 5000 + "\0",
    "passwd=" + "\0" * 3 + "A1" * 40 + "\0",
]


def _plain(text):
    text, found = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda x: (x[1], ["assign", "access", "hex"].index(x[0])))


def _random_texts(n):
    rng = random.Random(3)
    parts = ["token", "Secret", "=", ":", " ", "'", '"', "AKIA", "0f3a" * 3, "ABCD1234", "ab", "é", "\n", "-", "password", "zq"]
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(n)]


def test_patterns_equal_a_plain_scan(spark):
    texts = ODD_TEXTS + _random_texts(400)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, findings string")
    for row in secrets.find_secrets(docs).collect():
        base = [tuple(f) for f in row.findings if f.kind != "model"]
        assert base == _plain(texts[row.doc_id]), texts[row.doc_id]
        assert row.findings == sorted(row.findings, key=lambda f: (f.start, secrets.KINDS.index(f.kind)))


def test_no_findings_leave_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "plain words"), (1, "plain words"), (None, "order 1234567890123456789")], "doc_id long, text string")
    assert [r.findings for r in secrets.find_secrets(docs).collect()] == [[], [], []]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    network = secrets.Network.fresh(rng, filters=3)
    codes, labels = rng.integers(0, 193, (6, secrets.WIDTH)), rng.integers(0, 2, 6).astype(float)

    def loss():
        p = network.score(codes)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    values = [network.kernel, network.bias, network.weights, network.offset]
    for value, gradient in zip(values, network.gradients(codes, labels), strict=True):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = value[place]
        value[place] = old + 1e-5
        up = loss()
        value[place] = old - 1e-5
        down = loss()
        value[place] = old
        assert abs((up - down) / 2e-5 - gradient[place]) < 1e-6


def test_network_finds_keys_without_a_known_form(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda: "".join(rng.choices(letters, k=32)) + "7"
    word = lambda: "".join(rng.choices(["tion", "ing", "the", "er", "on"], k=rng.randrange(1, 4)))
    plain = lambda: "-".join(word() for _ in range(5)) + f"/{rng.randrange(2030)}"
    texts = []
    for k in range(600):
        middle = f"token = {key()}" if k % 4 == 0 else key() if k % 20 == 2 else plain()
        texts.append(f"{word()} {word()} {middle} {word()}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id for r in secrets.find_secrets(docs).collect() if any(f.kind == "model" for f in r.findings)}
    unknown = set(range(2, 600, 20))
    assert len(added & unknown) >= 0.9 * len(unknown)
    assert len(added - unknown) <= 0.02 * 420


def test_network_finds_keys_without_digits(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    key = lambda signs: "".join(rng.choices(signs, k=20))
    word = lambda: "".join(rng.choices(["tion", "ing", "the", "er", "on"], k=rng.randrange(1, 4)))
    plain = lambda: "-".join(word() for _ in range(6)) + "-the-end"
    texts = []
    for k in range(600):
        middle = f"token = {key(letters + '0123456789')}" if k % 4 == 0 else key(letters) if k % 20 == 2 else plain()
        texts.append(f"{word()} {word()} {middle} {word()}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id for r in secrets.find_secrets(docs).collect() if any(f.kind == "model" for f in r.findings)}
    unknown = set(range(2, 600, 20))
    assert len(added & unknown) >= 0.9 * len(unknown)
    assert len(added - unknown) <= 0.02 * 420


def test_keys_planted_in_given_documents(spark):
    """Random keys of several alphabets among prose, in a corpus whose known secrets have other forms."""
    docs = spark.read.parquet(f"{data_root()}/sf0.1/documents.parquet").select("doc_id", "text").filter("text is not null")
    rng, keys = random.Random(11), {}
    for k in range(200):
        alphabet = secrets.ALPHABETS[k % len(secrets.ALPHABETS)]
        keys[k * 37] = "".join(rng.choices(alphabet, k=rng.randrange(24, 44)))
    planted = spark.createDataFrame(list(keys.items()), "doc_id long, key string")
    text = F.when(F.col("key").isNotNull(), F.concat("text", F.lit(" "), "key", F.lit(" und"))).otherwise(F.col("text"))
    found = secrets.find_secrets(docs.join(planted, "doc_id", "left").select("doc_id", text.alias("text")))
    marked = found.withColumn("added", F.filter("findings", lambda f: f["kind"] == "model")).filter("size(added) > 0")
    added = {r.doc_id for r in marked.select("doc_id").collect()}
    present = {r.doc_id for r in docs.join(planted, "doc_id").select("doc_id").collect()}
    assert len(added & present) >= 0.9 * len(present) > 150
    assert len(added - present) <= 40  # of about 1,900 other long runs of letters and digits


def test_every_example_is_learned(spark, monkeypatch):
    monkeypatch.setattr(secrets, "SHARE", 1000)
    texts = [f"see {k:05d}-of-the-many-pages now" if k % 10 else f"token = {k:05d}abcdefghijklmn" for k in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = secrets._candidates(docs).select(F.explode("candidates").alias("c"))
    examples = runs.select(F.lit(0).alias("network"), F.explode("c.views").alias("view"), "c.known")
    rows = secrets._lessons(examples).collect()
    cut = lambda data: {bytes(data[k : k + secrets.WIDTH]) for k in range(0, len(data), secrets.WIDTH)}
    learned = set().union(*(cut(r.codes) for r in rows))
    views = [(r.known, secrets.encode([r.view]).astype(np.uint8).tobytes()) for r in examples.collect()]
    assert len(views) == 6000 and len(rows) == 6
    assert all(code in learned for known, code in views if not known)
    held = sum(code not in learned for known, code in views if known)
    assert 60 < held < 180  # a fifth of 600 secrets sets the threshold
    assert sum(r.kinds.count(0) for r in rows) == held

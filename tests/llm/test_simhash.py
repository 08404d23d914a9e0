"""Near-duplicate groups against all pairs of fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from cardsettle.llm import simhash


def _plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(ids, fps, distance):
    """Smallest id reachable over links, by repeated passes over all pairs."""
    group = dict(zip(range(len(ids)), ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a in range(len(ids)):
            for b in range(len(ids)):
                if (fps[a] ^ fps[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    texts = [None, "", " \t", "One", "one", "a b", "ÀB c\x1cd e", "ſ K x y"]
    for _ in range(12):
        base = rng.choices(words, k=150)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, ["x"] * len(ids), strict=True)), "doc_id long, text string, fp string")
    fps = [_plain_fingerprint(t) for t in texts]
    expected = _groups(ids, fps, 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {ids[k]: (f"{fps[k]:016x}", expected[k]) for k in range(len(ids))}
    kept = simhash.keep_one_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert kept.columns == docs.columns


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 60, np.uint64)
    fps = np.unique(np.concatenate([centres] + [centres ^ (np.uint64(1) << rng.integers(0, 64, 60, np.uint64)) for _ in range(9)]))
    a, b = simhash.links_within(fps, 3)
    assert (np.bitwise_count(a ^ b) >= 1).all()
    parent = {int(x): int(x) for x in fps}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        parent[root(x)] = root(y)
    near = np.argwhere(np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 3)
    assert all(root(int(fps[i])) == root(int(fps[j])) for i, j in near)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (7, "x y z"), (7, "x y z")], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 4
    assert sorted((r.doc_id for r in simhash.keep_one_each(docs).collect()), key=str) == [7, None]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "a b c"), (None, "d e f"), (None, "x y z"), (7, "x y z"), (7, "g h i"), (7, "j k l"), (3, "j k l"), (3, "J K L")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text.lower(), r.doc_id) for r in simhash.keep_one_each(docs).collect())
    assert kept == [("a b c", None), ("d e f", None), ("g h i", 7), ("j k l", 3), ("x y z", 7)]


def test_every_way_of_cutting_ranges_finds_the_same_groups(spark):
    rng = np.random.default_rng(9)
    fps = [int(x) for x in rng.integers(0, 1 << 63, 40, np.uint64)]
    for _ in range(300):  # chains: each new one differs in up to five bits from an earlier one
        flips = rng.choice(64, rng.integers(1, 6), replace=False)
        fps.append(fps[rng.integers(len(fps))] ^ sum(1 << int(b) for b in flips))
    fps = sorted(set(fps))
    table = spark.createDataFrame([(int(np.uint64(x).astype(np.int64)),) for x in fps], "fp long")
    for distance in (1, 3, 4):
        expected = _groups(range(len(fps)), fps, distance)
        for range_size, most in ((1 << 20, 1 << 20), (16, 1 << 20), (64, 8), (1 << 20, 0)):
            links = simhash.near_links(table, distance, range_size, most).collect()
            group = {x: k for k, x in enumerate(fps)}
            edges = [(r.a % 2**64, r.b % 2**64) for r in links]
            assert all((a ^ b).bit_count() > 0 for a, b in edges)
            for _ in fps:
                before = dict(group)
                for a, b in edges:
                    group[a] = group[b] = min(group[a], group[b])
                if group == before:
                    break
            assert [group[x] for x in fps] == [expected[k] for k in range(len(fps))]

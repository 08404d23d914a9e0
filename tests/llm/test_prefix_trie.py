"""The prefix tree against a plain version, with any split into shards, and its queue."""

from __future__ import annotations

import hashlib
import random

import pytest

from cardsettle.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "node string, conv_id long, turn long, role string, text string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {n: sorted(c for c, turns in conversations.items() if tuple(turns[: len(n)]) == n) for n in nodes}
    found = set()
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        ends = ",".join(str(c) for c in members[n] if len(conversations[c]) == len(n))
        found.add((
            members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), sum(len(m) == len(n) + 1 for m in below),
            sum(not any(o[:-1] == m for o in nodes if o) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("large", [0.0, 0.05, 1.0])
def test_agrees_with_a_plain_version(spark, large):
    rng = random.Random(3)
    conversations = {c: [(rng.choice("ua"), rng.choice(("yes", "no thanks", ""))) for _ in range(rng.randrange(6))] for c in range(60)}
    conversations |= {c: [("u", "the same start"), ("a", "and end")] for c in range(100, 130)}
    conversations |= {200 + c: [("u", "a log that grows")] * (c + 1) for c in range(12)}
    rows = [("x", c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, large=large).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(conversations)


def test_odd_rows(spark):
    rows = [("x", 5, None, None, None), ("x", 5, 1, "u", "b c"), ("x", 5, 1, "u", "b c"), ("x", None, 1, "u", "lost"), ("x", 7, 0, "", "")]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == plain({5: [("", ""), ("u", "b c"), ("u", "b c")], 7: [("", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queue_returns_everything_from_memory_and_disk():
    rng, queue = random.Random(1), SpillingQueue(limit=10)
    sent = {key: [] for key in range(30)}
    for k in range(500):
        key = rng.randrange(30)
        sent[key].append(k)
        queue.push(key, k)
    assert {key: sorted(queue.take(key)) for key in range(30)} == sent
    assert list(queue.take(31)) == []

"""The manifest: every row proves the root, any change breaks the proof, odd tables are defined."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cardsettle.llm import merkle

SCHEMA = "doc_id long, text string, source string, node string, tree long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def proofs(spark, rows, **options):
    table = spark.createDataFrame([(*row, "x", 7) for row in rows], SCHEMA)
    found = merkle.manifest(table, ["doc_id", "text"], keep=["node", "text"], **options)
    return found.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("siblings"))).collect()


def test_small_tree_by_hand(spark):
    # Five rows of source a and one of b: ((0 1 2) (3 4)) and (5).
    rows = [(k, f"text {k}", "a" if k < 5 else "b") for k in range(6)]
    leaf = [sha(f"1:{k}6:text {k}") for k in range(6)]
    a = sha(sha(leaf[0] + leaf[1] + leaf[2]) + sha(leaf[3] + leaf[4]))
    found = {r.doc_id: r for r in proofs(spark, rows)}
    assert [found[k].leaf for k in range(6)] == leaf
    assert {(r.subroot, r.root) for r in found.values()} == {(a, sha(a + leaf[5])), (leaf[5], sha(a + leaf[5]))}
    assert [tuple(s) for s in found[3].siblings] == [("", leaf[4]), (sha(leaf[0] + leaf[1] + leaf[2]), ""), ("", leaf[5])]
    assert all(r.folded == r.root for r in found.values())


def test_order_of_input_and_partitions_do_not_matter(spark):
    rows = [(k % 40, f"text {k}", ("a", "b", None, "")[k % 7 % 4]) for k in range(100)]
    roots = {r.root for r in proofs(spark, rows)} | {r.root for r in proofs(spark, rows[::-1])}
    assert len(roots) == 1
    assert {r.root for r in proofs(spark, rows[1:])} != roots


def test_odd_rows(spark):
    same = [(1, "copy", "a")] * 30
    found = proofs(spark, [*same, (None, None, None), (None, "", None), (2, "é" * 70_000, "b")], fanout=2)
    assert len(found) == 33 and all(r.folded == r.root for r in found)
    assert {r.text for r in found if r.doc_id is None} == {None, ""}
    assert len({r.leaf for r in found}) == 4
    assert proofs(spark, []) == []
    alone = proofs(spark, [(1, "only", "a")])[0]
    assert alone.root == alone.subroot == alone.leaf and alone.siblings == []

"""The named corpus queries and the whole pipeline on a folder with nulls and copies, and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cardsettle.llm import queries as q

BY_DOCUMENT = [q.quality_rules, q.near_duplicate_groups, q.benchmark_contamination, q.language_mix, q.toxic_documents, q.repeated_passages, q.secret_findings]
TABLES = ["documents", "benchmark", "labels", "pages"]


@pytest.fixture(scope="module")
def empty_dir(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", BY_DOCUMENT, ids=lambda f: f.__name__)
def test_one_row_for_each_document(spark, odd_dir, empty_dir, query):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = query(spark, odd_dir)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert query(spark, empty_dir).collect() == []


def test_pages_come_back(spark, odd_dir, empty_dir):
    assert q.archived_pages(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    assert q.archived_pages(spark, empty_dir).collect() == []


def test_the_pipeline_writes_shards(spark, odd_dir, empty_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    assert corpus_pipeline.run(spark, empty_dir).collect() == []

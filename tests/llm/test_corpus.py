"""Tests for joining and excluding documents by id with different prefilter sizes."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from veilframe import runtime
from veilframe.llm.corpus import prefilter_by_ids, join_texts, exclude_documents
from veilframe.runtime import create_local_table

IDS = [*range(-500, 500), 2**40 + 2000, 2**63 - 5000]
SELECTED_IDS = [*IDS[::13], *IDS[-2:]]


@pytest.fixture
def docs(corpus):
    return corpus({doc_id: f"text {doc_id}" for doc_id in IDS})


@pytest.fixture
def wanted(spark):
    return create_local_table(
        spark, [(doc_id, "yes") for doc_id in SELECTED_IDS], "doc_id long, mark string"
    )


@pytest.mark.parametrize(
    ("limit", "passing"),
    [(runtime.BROADCAST_BYTES, (79, 79)), (300, (80, 200)), (8, (1002, 1002))],
)
def test_prefilter_size_affects_selectivity_but_not_results(
    docs, wanted, monkeypatch, limit, passing
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    assert passing[0] <= prefilter_by_ids(docs, wanted)[0].count() <= passing[1]
    matched_rows = [(doc_id, f"text {doc_id}", "yes") for doc_id in SELECTED_IDS]
    unmatched_rows = [
        (doc_id, f"text {doc_id}", None) for doc_id in IDS if doc_id not in SELECTED_IDS
    ]
    assert_rows(join_texts(wanted, docs), matched_rows)
    assert_rows(join_texts(wanted, docs, all_texts=True), matched_rows + unmatched_rows)
    assert_rows(
        exclude_documents(docs.withColumn("bits", F.lit(None).cast("string")), wanted),
        unmatched_rows,
    )


def test_prefilter_hashes_non_integer_ids(docs, wanted):
    docs, wanted = (
        df.withColumn("doc_id", F.expr("binary(string(doc_id))"))
        for df in (docs, wanted)
    )
    assert {
        int(row.doc_id) for row in prefilter_by_ids(docs, wanted)[0].collect()
    } == set(SELECTED_IDS)


def test_exclude_documents_preserves_columns_and_null_id_rows(
    spark, odd_docs, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 6)
    filtered_df = exclude_documents(
        odd_docs, create_local_table(spark, [(2,), (4,), (4,), (None,)], "doc_id long")
    )
    assert filtered_df.columns == odd_docs.columns
    assert_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in (-9, 1, 3, 5, 6, 7, 2**40, None)],
    )

"""Tests for exact deduplication."""

from tests.support import assert_rows, run_sql
from veilframe.llm import jobs
from veilframe.llm.exact_dedup import find_exact_duplicates
from veilframe.operators import joins


def test_job_matches_sql(spark, small):
    assert_rows(
        jobs.exact_copies(spark, small),
        run_sql(small, jobs.load_sql_statement("exact_copies"))[1],
    )


def test_handles_hash_collisions_and_salted_hot_key(corpus, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    texts = ["hot" if i % 3 == 0 else f"text {i % 500}" for i in range(900)] + [
        "Hot",
        "hot ",
    ]
    result_df = find_exact_duplicates(corpus(texts), hash_bytes=1).drop("text_sha256")
    first_id = texts.index
    assert_rows(
        result_df,
        [
            (i, first_id(text), texts.count(text), i == first_id(text))
            for i, text in enumerate(texts)
        ],
    )


def test_edge_case_rows(odd_docs):
    result_df = find_exact_duplicates(odd_docs, keep="largest").select(
        "doc_id", "keep_id", "group_size"
    )
    unique_rows = [(doc_id, doc_id, 1) for doc_id in (3, 4, 5, 6, -9)]
    assert_rows(
        result_df,
        [(1, 2, 2), (2, 2, 2), (7, 2**40, 2), (2**40, 2**40, 2), *unique_rows],
    )


def test_empty_table(corpus):
    assert find_exact_duplicates(corpus([])).collect() == []

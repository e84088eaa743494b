"""Tests for ranked search against SQL and dense-matrix reference implementations."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, SHARED_TEXT
from tests.support import assert_rows, run_sql
from veilframe.llm import jobs, ranked_search
from veilframe.llm.k2_treap import K2Treap
from veilframe.llm.ranked_search import Bm25, search
from veilframe.runtime import create_local_table

POSITIONS = st.tuples(st.integers(0, 11), st.integers(0, 70))


def queries(spark, items):
    return create_local_table(
        spark,
        [(*item, "clash") for item in items],
        "item_id long, text string, score string",
    )


def rank_with_sql(spark, data_dir, texts, items):
    create_local_table(spark, texts.items(), "doc_id long, text string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    queries(spark, items).write.parquet(f"{data_dir}/benchmark.parquet")
    return run_sql(data_dir, jobs.load_sql_statement("benchmark_neighbours"))[1]


@given(
    st.dictionaries(POSITIONS, st.integers(1, 4), min_size=1, max_size=300),
    st.integers(1, 6),
    st.randoms(),
)
def test_treap_returns_top_k_columns_and_breaks_ties_by_lowest_index(points, k, rng):
    (rows, columns), weights = np.array(list(points)).T, np.array(list(points.values()))
    matrix = np.zeros((rows.max() + 1, columns.max() + 1), int)
    matrix[rows, columns] = weights
    query_rows = [
        rng.sample(range(len(matrix)), rng.randint(0, len(matrix))) for _ in range(5)
    ]
    min_scores = np.array([1, 1, 1, 3, 6])
    expected = []
    for query_id, (row_ids, min_score) in enumerate(zip(query_rows, min_scores)):
        scores = matrix[row_ids].sum(axis=0)
        expected += [
            (query_id, col, scores[col])
            for col in np.argsort(-scores, kind="stable")[:k]
            if scores[col] >= min_score
        ]
    flat_rows = np.array(sum(query_rows, []), int)
    sizes = np.array(list(map(len, query_rows)))
    assert (
        list(
            zip(
                *K2Treap(rows, columns, weights).best_columns(
                    flat_rows, sizes, k, min_scores
                )
            )
        )
        == expected
    )


def test_treap_is_compact_and_prunes_low_scoring_ranges(monkeypatch):
    rng = np.random.default_rng(0)
    rows, columns = np.nonzero(rng.random((64, 8192)) < 0.1)
    weights = rng.integers(1, 100, len(rows)) + 10_000 * (columns == columns[0])
    treap = K2Treap(rows, columns, weights)
    original_halves = K2Treap._halves
    expanded = []
    monkeypatch.setattr(
        K2Treap,
        "_halves",
        lambda self, ranges: expanded.extend(ranges[0].first)
        or original_halves(self, ranges),
    )
    _, top_columns, _ = treap.best_columns(
        np.arange(8), np.array([8]), 1, np.array([1])
    )
    assert (
        top_columns.tolist() == [columns[0]]
        and len(expanded) < 8192 / 10
        and treap.nbytes < 6.1 * len(rows)
    )


def test_job_matches_sql(spark, small):
    assert_rows(
        jobs.benchmark_neighbours(spark, small),
        run_sql(small, jobs.load_sql_statement("benchmark_neighbours"))[1],
    )


def test_sharding_and_query_batching_preserve_results(spark, tiny, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 300)
    docs_df, queries_df = (
        spark.read.parquet(f"{tiny}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = run_sql(tiny, jobs.load_sql_statement("benchmark_neighbours"))[1]
    assert_rows(
        search(docs_df, queries_df, 3, block_bytes=6000),
        [row for row in expected if row[1] <= 3],
    )


def test_bm25_score_matches_manual_calculation(spark, corpus):
    """The IDF weight is floor(1000 · ln(6 / 3)) = 693, and the length norm is 25 + 75 · 3 · 2 / 4 = 137 percent."""
    result_df = search(
        corpus(["Cat,cat dog", "dog", "..."]),
        queries(spark, [(1, "CAT cat")]),
        scoring=Bm25(12, 75),
    )
    assert_rows(result_df, [(1, 1, 0, 693 * (2 * 10**9 // (2000 + 12 * 137)))])


def test_edge_case_rows(spark, odd_docs, tmp_path):
    items = [
        (1, None),
        (2, "?!"),
        (3, "b É"),
        (4, SHARED_TEXT),
        (5, "absent"),
        (None, LONG_TEXT),
    ]
    result_df = search(odd_docs, queries(spark, [*items, (4, SHARED_TEXT), (3, "a")]))
    assert_rows(result_df, rank_with_sql(spark, tmp_path, EDGE_CASE_TEXTS, items))


def test_duplicate_documents_are_ranked_by_id(spark, corpus):
    result_df = search(
        corpus(["same words"] * 3000 + ["other"] * 9), queries(spark, [(1, "words")])
    )
    assert_rows(result_df.select("rank", "doc_id"), [(n + 1, n) for n in range(10)])


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), (["a"], []), (["a"] * 999, [(1, "a")])]
)
def test_empty_tables_and_zero_weight_terms_return_no_results(
    spark, corpus, texts, items
):
    assert search(corpus(texts), queries(spark, items)).collect() == []

"""Tests for probabilistic suffix tree scoring against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows, collect_by_key, get_executed_plan, run_sql
from veilframe import runtime
from veilframe.llm import jobs, key_totals, suffix_tree
from veilframe.llm.suffix_tree import SuffixTree, TreeScheme, fit_tree, score_texts


def steps(text, max_depth):
    """Yield each token with its contexts, shortest first. The empty token marks both the start and end of the text."""
    tokens = [b"", *(text or "").encode().lower().split(), b""]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - size : pos]) for size in range(min(max_depth, pos) + 1)
        ]


def reference_tree_scorer(train_texts, scheme):
    """Fit a reference tree and return a function that computes a text's score and mean context depth."""
    next_counts = defaultdict(Counter)
    for token, contexts in (
        step for text in train_texts for step in steps(text, scheme.max_depth)
    ):
        for context in contexts:
            next_counts[context][token] += 1
    totals = {context: counts.total() for context, counts in next_counts.items()}
    states = set()
    for context, counts in next_counts.items():
        if context and totals[context] >= scheme.min_count:
            parent_counts, scale = (
                next_counts[context[1:]],
                totals[context] / totals[context[1:]],
            )
            outcomes = [
                (count, parent_counts[token] * scale)
                for token, count in counts.items()
                if count > 1
            ]
            outcomes.append(
                [
                    totals[context] - sum(outcome[i] for outcome in outcomes)
                    for i in (0, 1)
                ]
            )
            divergence = sum(
                count * math.log(count / expected)
                for count, expected in outcomes
                if count
            )
            if divergence > scheme.penalty * len(counts) * math.log(totals[()]):
                states.add(context)

    def score(text):
        log_prob, depths = 0.0, []
        for token, contexts in steps(text, scheme.max_depth):
            prob = (next_counts[()][token] + 1) / (
                totals[()] + len(next_counts[()]) + 1
            )
            depth = 0
            for context in filter(states.__contains__, contexts):
                counts, depth = next_counts[context], len(context)
                prob = (counts[token] + len(counts) * prob) / (
                    totals[context] + len(counts)
                )
            log_prob += math.log10(prob)
            depths.append(depth)
        return log_prob, sum(depths) / len(depths)

    return score


def make_context_dependent_texts(count, seed):
    """Generate texts in which the word after "b c" depends on the word before it."""
    rng = random.Random(seed)
    return [
        " ".join(
            rng.choices(["a b c x", "D b c y", "u", "v", "w"], k=rng.randint(0, 30))
        )
        for _ in range(count)
    ]


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(0, 3))
def test_packed_numbers_round_trip_for_full_and_sliced_arrays(numbers, split_idx):
    split_idx = min(split_idx, len(numbers))
    packed = key_totals.pack_numbers(
        np.array(numbers, np.int64), np.array([0, split_idx, len(numbers)])
    )
    assert key_totals.unpack_numbers(packed).tolist() == numbers
    assert key_totals.unpack_numbers(packed[1:]).tolist() == numbers[split_idx:]


def test_job_matches_references_and_beats_unigram_baseline_on_held_out_texts(
    spark, small, sample_texts
):
    held_out = [
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    scores_df = jobs.text_scores(spark, small).cache()
    statement = f"CREATE TABLE held_out AS SELECT unnest({held_out}); {jobs.load_sql_statement('unigram_scores')}"
    assert_rows(scores_df.drop("score", "mean_depth"), run_sql(small, statement)[1])
    score = reference_tree_scorer(
        [text for doc_id, text in sample_texts.items() if doc_id not in held_out],
        TreeScheme(),
    )
    assert_rows(
        scores_df.select("doc_id", "score", "mean_depth"),
        [(n, *score(text)) for n, text in sample_texts.items()],
    )
    assert (
        scores_df.filter("held_out").agg(F.expr("sum(score - base_score)")).first()[0]
        > 0
    )
    scores_df.unpersist()


@pytest.mark.parametrize(
    "scheme", [TreeScheme(0), TreeScheme(4, min_count=1, penalty=0.05)]
)
def test_scores_match_reference_with_small_chunks_small_buckets_and_no_broadcast(
    corpus, monkeypatch, scheme
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(suffix_tree, "CHUNK_BYTES", 500)
    monkeypatch.setattr(key_totals, "BUCKET_ENTRIES", 200)
    texts = make_context_dependent_texts(200, 1)
    scores_df = score_texts(corpus(texts), F.col("doc_id") < 150, scheme)
    score = reference_tree_scorer(texts[:150], scheme)
    assert_rows(
        scores_df.select("doc_id", "score", "mean_depth"),
        [(n, *score(text)) for n, text in enumerate(texts)],
    )
    assert "Exchange" not in get_executed_plan(scores_df)


def test_uses_longer_context_when_its_parent_is_pruned(corpus):
    """The context "b c" is no more predictive than "c", but "a b c" determines the next word."""
    rows_by_id = collect_by_key(
        score_texts(
            corpus(["a b c x", "a b c y", *make_context_dependent_texts(300, 2)]),
            F.col("doc_id") > 1,
        ),
        "doc_id",
    )
    assert (
        rows_by_id[0].base_score == pytest.approx(rows_by_id[1].base_score, abs=0.1)
        and rows_by_id[0].score > rows_by_id[1].score + 3
    )


def test_edge_case_rows(odd_docs):
    score = reference_tree_scorer(
        [
            text
            for doc_id, text, *_ in EDGE_CASE_ROWS
            if doc_id is not None and doc_id > 1
        ],
        TreeScheme(),
    )
    expected = [
        (doc_id, len((text or "").split()) + 1, score(text)[0])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(
        score_texts(odd_docs, F.col("doc_id") > 1).select(
            "doc_id", "n_tokens", "score"
        ),
        expected,
    )


def test_empty_training_set_and_empty_table(corpus):
    assert_rows(
        score_texts(corpus(["two words"]), F.lit(False)),
        [(0, False, 3, 0, 0, 0.0, 0.0, 0.0)],
    )
    assert score_texts(corpus([]), F.lit(True)).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, 0])
def test_saved_tree_matches_reference_on_new_texts(
    spark, corpus, output, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(suffix_tree, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(key_totals, "BUCKET_ENTRIES", 200)
    scheme = TreeScheme(3, 8, 0.25)
    train_texts = make_context_dependent_texts(200, 3)
    new_texts = [*make_context_dependent_texts(30, 4), "a b c unseen x", "", None]
    fit_tree(corpus(train_texts), scheme).save(output)
    tree = SuffixTree.load(spark, output)
    score = reference_tree_scorer(train_texts, scheme)
    scores_df = tree.score(corpus(new_texts)).select("doc_id", "score", "mean_depth")
    assert_rows(scores_df, [(n, *score(text)) for n, text in enumerate(new_texts)])
    ngrams = {
        (token, context)
        for text in train_texts
        for token, contexts in steps(text, 3)
        for context in contexts
    }
    assert (
        tree.scheme == scheme
        and tree.nodes.count() == tree.nodes.distinct().count() < len(ngrams)
    )


def test_tree_fits_and_scores_edge_case_rows(odd_docs):
    scheme = TreeScheme(max_depth=1)
    score = reference_tree_scorer([text for _, text, *_ in EDGE_CASE_ROWS], scheme)
    scores_df = fit_tree(odd_docs, scheme).score(odd_docs).select("doc_id", "score")
    assert_rows(
        scores_df, [(doc_id, score(text)[0]) for doc_id, text, *_ in EDGE_CASE_ROWS]
    )


def test_tree_fitted_on_empty_corpus_round_trips_with_empty_vocabulary(
    spark, corpus, output
):
    fit_tree(corpus([]), TreeScheme(max_depth=1)).save(output)
    tree = SuffixTree.load(spark, output)
    assert_rows(tree.score(corpus(["two words"])), [(0, 3, 0, 0, 0.0, 0.0, 0.0)])
    assert tree.score(corpus([])).collect() == []

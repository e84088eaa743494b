"""Tests for vote counting and noisy-max aggregation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.support import assert_rows, collect_by_key, read_rows
from veilframe.accounting.renyi import ORDERS
from veilframe.operators import voting
from veilframe.plans import votes as jobs

SEED = "made up for the tests"


def simulate_answers(votes, sigma, num_trials=300):
    """Simulate noisy-max labels for each row of ``votes``, returning one row of labels per trial."""
    votes = np.array(votes)
    return (
        votes + sigma * np.random.default_rng(0).normal(size=(num_trials, *votes.shape))
    ).argmax(axis=-1)


def test_ties_resolve_to_lowest_label_and_invalid_predictions_are_rejected(
    spark, make_tables
):
    zeros = [0.0] * 10
    predictions = [
        zeros,
        [0.0, 0.5, 0.5] + zeros[3:],
        zeros[1:] + [math.inf],
        None,
        zeros[1:],
        zeros[1:] + [math.nan],
        zeros[1:] + [None],
    ]
    rows = [
        {"ensemble_id": 1, "image_id": 1, "teacher_no": i, "probs": probs}
        for i, probs in enumerate(predictions)
    ]
    tables = make_tables(
        teacher_predictions=rows * 2
        + [{"ensemble_id": 1, "image_id": 2, "teacher_no": 0}]
    )
    assert_rows(
        jobs.vote_histogram(spark, tables),
        [(1, 1, [1, 1] + [0] * 7 + [1], 3, 4), (1, 2, [0] * 10, 0, 1)],
    )
    assert_rows(jobs.plurality_vote(spark, tables), [(1, 1, 0, 1, 0, 1 / 3)])


@pytest.mark.parametrize("votes", [[30, 20, 0], [0, 25, 0, 0, 15, 0, 0, 0, 10, 0]])
def test_identical_histograms_get_independent_noise_per_class(spark, votes):
    queries_df = spark.range(40_000).withColumns(
        {"votes": F.lit(votes), "sigma": F.lit(15.0)}
    )
    labelled_df = voting.with_noisy_label(queries_df, ["id"], SEED, len(votes))
    label_counts = Counter(dict(labelled_df.groupBy("noisy_label").count().collect()))
    expected = np.bincount(simulate_answers(votes, 15.0, 400_000)) / 10
    assert all(
        abs(label_counts[label] - count) < 5 * math.sqrt(count)
        for label, count in enumerate(expected)
    )


def test_noisy_label_rejects_zero_sigma(spark):
    queries_df = spark.range(1).withColumns(
        {"votes": F.lit([1, 0]), "sigma": F.lit(0.0)}
    )
    with pytest.raises(PySparkException, match="sigma must be positive"):
        voting.with_noisy_label(queries_df, ["id"], SEED).collect()


def test_noisy_max_flip_count_matches_simulation(spark, small):
    queries = read_rows(small, "saved_votes", once_by="query_id")
    answers = collect_by_key(jobs.noisy_max(spark, small, seed=SEED), "query_id")
    votes = np.array([query["votes"] for query in queries])
    simulated = simulate_answers(
        votes, np.array([[query["sigma"]] for query in queries])
    )
    expected = (simulated != votes.argmax(axis=1)).sum(axis=1).mean()
    num_flips = (
        np.array([answers[query["query_id"]].noisy_label for query in queries])
        != votes.argmax(axis=1)
    ).sum()
    assert len(answers) == len(queries) and abs(num_flips - expected) < 4 * math.sqrt(
        expected
    )


def test_label_noise_tradeoff_matches_simulation(spark, small):
    truth = {
        row["image_id"]: row["label"]
        for row in read_rows(small, "labelled_images")
        if row["label"] in range(10)
    }
    histograms = [
        row
        for row in jobs.vote_histogram(spark, small).collect()
        if row.teachers and row.image_id in truth
    ]
    tradeoff = collect_by_key(
        jobs.label_noise_tradeoff(spark, small, seed=SEED), "ensemble_id", "sigma"
    )
    assert set(tradeoff) == {
        (row.ensemble_id, sigma) for row in histograms for sigma in (6.7, 57, 200)
    }
    for (ensemble_id, sigma), row in tradeoff.items():
        votes, labels = zip(
            *[
                (h.votes, truth[h.image_id])
                for h in histograms
                if h.ensemble_id == ensemble_id
            ]
        )
        assert row.queries == len(votes)
        assert row.plurality_accuracy == pytest.approx(
            np.mean(np.argmax(votes, axis=1) == labels)
        )
        assert abs(
            row.noisy_accuracy - np.mean(simulate_answers(votes, sigma) == labels)
        ) < 2 / math.sqrt(len(votes))
        worst_case_epsilon, _ = brute.best_epsilon(
            {order: len(votes) * order / sigma**2 for order in ORDERS}
        )
        assert row.epsilon_worst_case == pytest.approx(worst_case_epsilon)

"""Test the privacy accountants against brute-force references on typical, tied, unanimous and extreme votes."""

import itertools
import json
import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.support import assert_rows, collect_by_key, read_rows, collect_rows
from veilframe.accounting import (
    calibration,
    labellings,
    sampled_gaussian,
    smoothing,
    worst_case,
)
from veilframe.accounting.renyi import ORDERS
from veilframe.accounting.vote_bounds import (
    CostCurves,
    Histograms,
    log_flip_bound,
    query_costs,
    unanimous_histogram,
)
from veilframe.functions import normal_tail
from veilframe.functions.literals import number_array
from veilframe.plans import votes as jobs
from veilframe.plans.votes.labels import read_saved_votes
from veilframe.runtime import create_local_table

SIX_ORDERS = (2.0, 4.0, 8.0, 16.0, 32.0, 64.0)


def pad_to_ten_classes(*counts):
    return [0, *counts] + [0] * (9 - len(counts))


def random_votes(num_teachers, num_queries, agreement):
    rng = np.random.default_rng(num_teachers)
    class_probs = agreement * np.eye(10)[rng.integers(10, size=num_queries)] + (
        1 - agreement
    ) * rng.dirichlet([0.3] * 10, num_queries)
    return [rng.multinomial(num_teachers, probs).tolist() for probs in class_probs]


# Maps each labelling ID to its queries, as (votes, sigma) pairs.
TYPICAL_QUERIES = {
    1: [
        (votes, 20.0)
        for votes in [
            pad_to_ten_classes(200),
            pad_to_ten_classes(100, 100),
            pad_to_ten_classes(197),
            [20] * 10,
            *random_votes(200, 4, 0.6),
        ]
    ],
    2: [
        (votes, 10.0)
        for votes in [pad_to_ten_classes(50)] * 40 + random_votes(50, 4, 0.5)
    ],
    3: [(pad_to_ten_classes(100), 12.0)] * 9
    + [(pad_to_ten_classes(90, 4, 3), 15.0), (pad_to_ten_classes(60, 40), 200.0)],
    4: [(pad_to_ten_classes(7, 3), 31.0), (pad_to_ten_classes(1), 31.0)],
}
EXTREME_QUERIES = {
    5: [
        (pad_to_ten_classes(200), 0.5),
        (pad_to_ten_classes(150, 50), 1.0),
        (pad_to_ten_classes(100, 99, 1), 0.2),
        (pad_to_ten_classes(1), 1e4),
    ]
}


def saved_votes(queries_by_labelling):
    queries = [
        (labelling_id, *query)
        for labelling_id, group in queries_by_labelling.items()
        for query in group
    ]
    return [
        {
            "query_id": 2**40 + i,
            "labelling_id": labelling_id,
            "votes": votes,
            "sigma": sigma,
        }
        for i, (labelling_id, votes, sigma) in enumerate(queries)
    ]


QUERIES = saved_votes(TYPICAL_QUERIES | EXTREME_QUERIES)


@pytest.fixture
def tables(make_tables):
    return make_tables(saved_votes=QUERIES + QUERIES[::3])


@pytest.fixture
def ordinary(make_tables):
    return make_tables(saved_votes=saved_votes(TYPICAL_QUERIES) * 2)


def test_normal_tail_is_accurate_beyond_underflow():
    xs = np.concatenate([np.linspace(0, 30, 601), np.geomspace(30, 1000, 50)])
    exact = np.array([float(brute.erfc(x).ln()) for x in xs.tolist()])
    assert normal_tail.log_erfc(xs) == pytest.approx(exact, rel=1e-13, abs=1e-13)
    assert normal_tail.inverse_log_erfc(exact) == pytest.approx(
        xs, rel=1e-12, abs=1e-12
    )


def test_worst_case_epsilon_and_sigma_for_1000_queries(spark):
    # (sigma, epsilon, best order) at delta = 1e-5.
    expected = [
        (6.7, 56.06627810475641, 2),
        (50.0, 4.6932591754491515, 6.5),
        (57.0, 4.073329990545205, 7),
        (60.0, 3.8545526356364874, 7.5),
        (200.0, 1.0979871712602955, 22.4),
    ]
    sigmas_df = create_local_table(spark, expected, "sigma double")
    assert_rows(
        worst_case.with_epsilon(sigmas_df, "1000 / pow(sigma, 2)").select(
            "sigma", "epsilon", "best_order"
        ),
        expected,
    )
    targets_df = create_local_table(
        spark, [(0.05,), (1.0,), (4.0,), (8.0,)], "target_eps double"
    )
    required_sigma_df = worst_case.with_needed_sigma(
        targets_df.withColumn("queries", F.lit(1000))
    ).select(F.round("needed_sigma", 4))
    assert collect_rows(required_sigma_df) == [
        (None,),
        (219.1608,),
        (57.9955,),
        (30.9078,),
    ]
    assert (len(ORDERS), len(labellings.SIGMA_GRID)) == (226, 82)


def test_flip_risk(spark, tables):
    expected = []
    for query in QUERIES:
        votes = query["votes"]
        ranked = sorted(query["votes"], reverse=True)
        log_q = float(brute.flip_probability_bound(votes, query["sigma"]).ln())
        expected.append(
            (query["query_id"], votes.index(ranked[0]), ranked[0] - ranked[1], log_q)
        )
    assert min(row[-1] for row in expected) < -10_000
    assert_rows(jobs.gnmax_flip_risk(spark, tables), expected, 1e-11)


def test_gaussian_query_cost(spark, tables):
    expected = [
        (
            q["query_id"],
            order,
            max(1e-9, brute.query_cost(bound, q["sigma"], order)),
            order / q["sigma"] ** 2,
        )
        for q in QUERIES
        for bound in [brute.flip_probability_bound(q["votes"], q["sigma"])]
        for order in SIX_ORDERS
    ]
    assert any(1e-9 < cost < worst_case_cost for *_, cost, worst_case_cost in expected)
    assert_rows(jobs.gnmax_query_cost(spark, tables), expected)


def test_laplace_cost_when_flip_bound_underflows(spark, make_tables):
    tables = make_tables(saved_votes=saved_votes({1: [(pad_to_ten_classes(100), 0.1)]}))
    log_q = math.log(9 * 1002 / 4) - 1000
    expected = [
        (order, log_q, max(1e-9, (log_q + 20 * (order - 1)) / (order - 1)))
        for order in SIX_ORDERS
    ]
    assert_rows(jobs.lnmax_query_cost(spark, tables).drop("query_id"), expected)


def test_threshold_cost(spark, tables):
    expected = []
    for query in QUERIES:
        margin, sigma = max(query["votes"]) - 0.7 * sum(query["votes"]), query["sigma"]
        pass_prob = math.erfc(-margin / (math.sqrt(2) * sigma)) / 2
        expected += [
            (
                query["query_id"],
                o,
                pass_prob,
                max(1e-9, brute.threshold_cost(margin, sigma, o)),
            )
            for o in SIX_ORDERS
        ]
    assert_rows(jobs.threshold_query_cost(spark, tables), expected)


def test_expected_cost_of_answering_only_confident_queries(spark, tables):
    expected = []
    for labelling_id, queries in (TYPICAL_QUERIES | EXTREME_QUERIES).items():
        expected_answers = 0
        costs = dict.fromkeys(ORDERS, 0)
        for votes, sigma in queries:
            margin = max(votes) - 0.7 * sum(votes)
            bound = brute.flip_probability_bound(votes, sigma)
            pass_prob = math.erfc(-margin / (math.sqrt(2) * sigma)) / 2
            expected_answers += pass_prob
            for order in ORDERS:
                costs[order] += brute.threshold_cost(margin, sigma, order)
                costs[order] += pass_prob * brute.query_cost(bound, sigma, order)
        expected.append(
            (labelling_id, len(queries), expected_answers, *brute.best_epsilon(costs))
        )
    assert_rows(jobs.threshold_epsilon(spark, tables), expected)


def test_threshold_sensitivity(spark, tables):
    expected = []
    for labelling_id, queries in (TYPICAL_QUERIES | EXTREME_QUERIES).items():
        num_teachers = max(sum(votes) for votes, _ in queries)
        totals = np.zeros(num_teachers)
        for votes, sigma in queries:
            cost = [
                brute.threshold_cost(count - 0.7 * num_teachers, sigma, 8)
                for count in range(num_teachers + 1)
            ]
            for d in range(max(max(votes), num_teachers - max(votes))):
                neighbours = [
                    (v, v + offset)
                    for v in (max(votes) - d, max(votes) + d)
                    for offset in (-1, 1)
                ]
                totals[d] += max(
                    abs(cost[a] - cost[b])
                    for a, b in neighbours
                    if 0 <= min(a, b) and max(a, b) <= num_teachers
                )
        totals = totals.clip(1e-9)
        smooth = (totals * np.exp(-0.49 * np.arange(num_teachers) / 8)).max()
        expected += [
            (labelling_id, distance, total, smooth)
            for distance, total in enumerate(totals)
        ]
    assert_rows(jobs.threshold_local_sensitivity(spark, tables), expected)


def test_data_dependence_screen(spark, tables):
    ensemble_sizes, expected = defaultdict(int), []
    for query in QUERIES:
        key = query["labelling_id"], query["sigma"]
        ensemble_sizes[key] = max(ensemble_sizes[key], sum(query["votes"]))
    for (labelling_id, sigma), num_teachers in ensemble_sizes.items():
        unanimous_bound = brute.flip_probability_bound(
            pad_to_ten_classes(num_teachers), sigma
        )
        gnmax_count = sum(
            brute.is_data_independent(
                brute.query_cost(unanimous_bound, sigma, o), o / sigma**2
            )
            for o in ORDERS
        )
        min_costs = {
            o: min(
                brute.threshold_cost(v - 0.7 * num_teachers, sigma, o)
                for v in (0, num_teachers)
            )
            for o in ORDERS
        }
        threshold_count = sum(
            brute.is_data_independent(cost, order / (2 * sigma**2))
            for order, cost in min_costs.items()
        )
        expected.append(
            (
                labelling_id,
                sigma,
                num_teachers,
                gnmax_count,
                threshold_count,
                gnmax_count == 226,
            )
        )
    assert_rows(jobs.data_dependence_screen(spark, tables), expected)


def reference_epsilon(queries):
    bounds = [
        (brute.flip_probability_bound(votes, sigma), sigma) for votes, sigma in queries
    ]
    return brute.best_epsilon(
        {
            order: sum(brute.query_cost(*bound, order) for bound in bounds)
            for order in ORDERS
        }
    )


@pytest.mark.parametrize("block_size", [2, labellings.BLOCK_HISTOGRAMS])
def test_labelling_epsilon_is_marked_private_and_bounded_by_worst_case(
    spark, tables, monkeypatch, block_size
):
    monkeypatch.setattr(labellings, "BLOCK_HISTOGRAMS", block_size)
    epsilon_df = jobs.gnmax_epsilon(spark, tables)
    assert_rows(
        epsilon_df,
        [
            (key, len(queries), *reference_epsilon(queries))
            for key, queries in (TYPICAL_QUERIES | EXTREME_QUERIES).items()
        ],
    )
    assert epsilon_df.schema["epsilon"].metadata["releasable"] is False
    worst_case_by_id = collect_by_key(
        jobs.worst_case_epsilon(spark, tables), "labelling_id"
    )
    assert all(
        row.epsilon <= worst_case_by_id[row.labelling_id].epsilon + 1e-12
        for row in epsilon_df.collect()
    )


def test_sigma_sweep_computes_and_writes_curves(spark, tables, output):
    curves_df = jobs.sigma_sweep(spark, tables, output=output)
    sample_sigmas = (5.0, 17.0, 48.0, 78.0, 310.0)
    expected = [
        (key, sigma, reference_epsilon([(votes, sigma) for votes, _ in queries])[0])
        for key, queries in (TYPICAL_QUERIES | EXTREME_QUERIES).items()
        for sigma in sample_sigmas
    ]
    assert_rows(curves_df.filter(F.col("trial_sigma").isin(*sample_sigmas)), expected)
    records = [
        json.loads(line)
        for path in Path(output).rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert [
        tuple(point["sigma"] for point in record["curve"]) for record in records
    ] == [labellings.SIGMA_GRID] * 5


def test_local_sensitivity_at_every_distance(spark, ordinary):
    expected = []
    for query in saved_votes(TYPICAL_QUERIES):
        num_teachers = max(
            sum(votes) for votes, _ in TYPICAL_QUERIES[query["labelling_id"]]
        )
        for order in (2.0, 8.0, 64.0):
            bounds = brute.sensitivity(query["sigma"], order, 10).by_distance(
                query["votes"], num_teachers
            )
            expected += [
                (query["query_id"], query["labelling_id"], order, d, bound)
                for d, bound in enumerate(bounds)
            ]
    assert_rows(
        jobs.gnmax_local_sensitivity(spark, ordinary, orders=(2.0, 8.0, 64.0)),
        expected,
        1e-7,
    )


def brute_force_sensitivities(votes, sigma, num_active_classes):
    """Return, per order, the maximum cost change from moving one vote, over all histograms within each distance.

    Votes move only between the first ``num_active_classes`` classes. Costs come from the accountant under test.
    """
    num_teachers = sum(votes)
    free_counts = (
        np.indices([num_teachers + 1] * (num_active_classes - 1))
        .reshape(num_active_classes - 1, -1)
        .T
    )
    free_counts = free_counts[free_counts.sum(axis=1) <= num_teachers]
    histograms = np.pad(
        np.c_[free_counts, num_teachers - free_counts.sum(axis=1)],
        ((0, 0), (0, len(votes) - num_active_classes)),
    )

    def compute_costs(rows):
        return query_costs(
            log_flip_bound(-np.sort(-rows), sigma), sigma, np.array(SIX_ORDERS)
        )

    base_costs, sensitivities, one_hot = (
        compute_costs(histograms),
        0,
        np.eye(len(votes), dtype=int),
    )
    for src, dst in itertools.permutations(range(num_active_classes), 2):
        neighbours = histograms + (one_hot[dst] - one_hot[src]) * (
            histograms[:, [src]] > 0
        )
        sensitivities = np.maximum(
            sensitivities, np.abs(compute_costs(neighbours) - base_costs)
        )
    distances = np.abs(histograms - votes).sum(axis=1) // 2
    return np.array(
        [
            sensitivities[distances <= distance].max(axis=0)
            for distance in range(num_teachers)
        ]
    ).T


def test_sensitivity_bounds_cover_all_neighbours_at_every_distance_and_order(
    spark, make_tables
):
    cases = [
        ((100, 100), 3.0, 3),
        ((130, 70), 6.7, 3),
        ((200,), 20.0, 3),
        ((30, 6, 3, 1), 1.4, 4),
        ((20, 20), 6.0, 4),
    ]
    cases = [
        ([*counts] + [0] * (10 - len(counts)), sigma, num_active_classes)
        for counts, sigma, num_active_classes in cases
    ]
    tables = make_tables(
        saved_votes=saved_votes({i: [case[:2]] for i, case in enumerate(cases)})
    )
    local = collect_by_key(
        jobs.gnmax_local_sensitivity(spark, tables),
        "labelling_id",
        "rdp_order",
        "distance",
    )
    smooth = collect_by_key(
        jobs.smooth_sensitivity(spark, tables), "labelling_id", "rdp_order", "scope"
    )
    for i, case in enumerate(cases):
        for order, exact in zip(SIX_ORDERS, brute_force_sensitivities(*case)):
            bounds = np.array(
                [
                    local[i, order, distance].local_sensitivity
                    for distance in range(len(exact))
                ]
            )
            assert (exact <= bounds * (1 + 1e-9) + 1e-12).all()
            exact_smooth = (exact * np.exp(-0.49 / order * np.arange(len(exact)))).max()
            for scope in ("query", "labelling"):
                assert (
                    exact_smooth
                    <= smooth[i, order, scope].smooth_sensitivity * (1 + 1e-9) + 1e-12
                )


def test_smooth_sensitivity_per_query_and_per_labelling(spark, ordinary, monkeypatch):
    monkeypatch.setattr(labellings, "BLOCK_HISTOGRAMS", 3)
    scopes = [
        ("labelling", key, None, queries) for key, queries in TYPICAL_QUERIES.items()
    ]
    scopes += [
        ("query", q["labelling_id"], q["query_id"], [(q["votes"], q["sigma"])])
        for q in saved_votes(TYPICAL_QUERIES)
    ]
    expected = []
    for scope, labelling_id, query_id, scope_queries in scopes:
        num_teachers = max(sum(votes) for votes, _ in TYPICAL_QUERIES[labelling_id])
        expected += [
            (
                scope,
                labelling_id,
                query_id,
                o,
                0.49 / o,
                brute.smooth_sensitivity(scope_queries, num_teachers, o),
            )
            for o in SIX_ORDERS
        ]
    assert_rows(jobs.smooth_sensitivity(spark, ordinary), expected, 1e-7)


def test_epsilon_with_publication_cost(spark, ordinary, monkeypatch):
    monkeypatch.setattr(labellings, "BLOCK_HISTOGRAMS", 3)
    # The brute-force reference uses plain floats, which underflow at the highest few orders.
    expected = [
        (key, *brute.smooth_epsilon(queries, [o for o in ORDERS if o < 160]))
        for key, queries in TYPICAL_QUERIES.items()
    ]
    epsilon_df = jobs.gnmax_epsilon_smooth(spark, ordinary)
    assert_rows(
        epsilon_df.select("labelling_id", "epsilon", "best_order"), expected, 1e-7
    )


def test_order_pruning_does_not_change_epsilon(spark, small):
    keys = ["labelling_id"]
    queries_df = read_saved_votes(spark, small, *keys, "sigma", "votes")
    blocks_df = labellings.build_vote_blocks(queries_df, keys).withColumn(
        "orders", number_array(ORDERS)
    )
    publication_cost = F.when(
        F.col("smooth_sensitivity") > 0,
        F.expr(smoothing.publication_cost_sql("smooth_sensitivity")),
    )
    publication_costs_df = smoothing.smooth_sensitivity(
        blocks_df, keys, skip_independent=True
    ).select(*keys, "rdp_order", publication_cost)
    query_costs_df = (
        jobs.gnmax_query_cost(spark, small, orders=ORDERS)
        .join(queries_df, "query_id")
        .select(*keys, "rdp_order", "rdp")
    )
    curves = defaultdict(dict)
    for labelling_id, order, cost in (
        query_costs_df.union(publication_costs_df)
        .groupBy(*keys, "rdp_order")
        .sum("rdp")
        .collect()
    ):
        curves[labelling_id][order] = cost
    expected = [
        (labelling_id, *brute.best_epsilon(curve))
        for labelling_id, curve in curves.items()
    ]
    assert_rows(
        jobs.gnmax_epsilon_smooth(spark, small).select(*keys, "epsilon", "best_order"),
        expected,
        1e-6,
    )


def test_published_epsilon_noise_scales_with_smooth_sensitivity(spark, make_tables):
    queries = [(pad_to_ten_classes(200), 20.0)] * 60 + [
        (pad_to_ten_classes(140, 60), 20.0)
    ] * 140
    tables = make_tables(saved_votes=saved_votes(dict.fromkeys(range(400), queries)))
    published = jobs.releasable_epsilon(
        spark, tables, agreement=0.8, seed="made up for the tests"
    ).collect()
    ((order, publication_cost),) = {
        (row.rdp_order, row.publication_cost) for row in published if row.is_estimate
    }
    multiplier = math.sqrt(
        order
        * math.exp(0.98 / order)
        / (publication_cost - (0.49 - math.log(0.02) / 2) / (order - 1))
    )
    total_rdp = sum(
        brute.query_cost(brute.flip_probability_bound(votes, sigma), sigma, order)
        for votes, sigma in queries
    )
    min_epsilon = publication_cost + math.log(1e5) / (order - 1)
    noise_std = multiplier * brute.smooth_sensitivity(queries, 200, order)
    samples = np.random.default_rng(0).normal(
        min_epsilon + total_rdp, noise_std, 100_000
    )
    expected = samples.clip(
        min_epsilon, published[0].worst_case_epsilon + publication_cost
    )
    actual = np.array([row.epsilon for row in published])
    actual = (actual - expected.mean()) / expected.std()
    assert (actual.mean(), actual.std()) == pytest.approx((0, 1), abs=0.13)


def test_published_epsilons_are_bounded_and_settings_are_independent_of_votes(
    spark, small, make_tables
):
    worst_case_by_id = collect_by_key(
        jobs.worst_case_epsilon(spark, small), "labelling_id"
    )
    independent_ids = {
        row.labelling_id
        for row in jobs.data_dependence_screen(spark, small).collect()
        if row[-1]
    }
    for seed in ("one", "two", "three"):
        published = jobs.releasable_epsilon(spark, small, seed=seed).collect()
        assert independent_ids and any(row.is_estimate for row in published)
        for row in published:
            assert row.worst_case_epsilon == pytest.approx(
                worst_case_by_id[row.labelling_id].epsilon
            )
            assert (
                row.publication_cost
                < row.epsilon
                <= row.worst_case_epsilon + row.publication_cost
            )
            if row.labelling_id in independent_ids:
                assert (row.epsilon, row.is_estimate, row.publication_cost) == (
                    row.worst_case_epsilon,
                    False,
                    0,
                )
    unanimous_votes = [
        row | {"votes": pad_to_ten_classes(sum(row["votes"]))}
        for row in read_rows(small, "saved_votes")
    ]
    settings_df = jobs.releasable_epsilon(
        spark, make_tables(saved_votes=unanimous_votes)
    ).drop("epsilon")
    assert_rows(
        settings_df, [[row[name] for name in settings_df.columns] for row in published]
    )


def test_confident_labels_abstain_at_expected_rate_and_incur_gnmax_cost_only_for_answers(
    spark, make_tables, output
):
    queries_by_labelling = {
        1: [(pad_to_ten_classes(70, 30), 10.0)] * 2000,
        2: [(pad_to_ten_classes(100), 5.0), (pad_to_ten_classes(34, 33, 33), 5.0)],
    }
    tables = make_tables(saved_votes=saved_votes(queries_by_labelling) * 2)
    outcomes_df = jobs.confident_labels(
        spark, tables, output=output, seed="made up for the tests"
    )
    assert (
        outcomes_df.columns
        == spark.read.parquet(f"{output}/releasable/outcomes").columns
    )
    assert_rows(
        outcomes_df.filter("labelling_id = 2").drop("query_id"),
        [(2, True, 1), (2, False, None)],
    )
    num_answered = outcomes_df.filter("labelling_id = 1 AND answered").count()
    assert num_answered == pytest.approx(1000, abs=100)
    flip_bound = brute.flip_probability_bound(pad_to_ten_classes(70, 30), 10.0)
    costs = {
        o: 2000 * brute.threshold_cost(0, 10.0, o)
        + num_answered * brute.query_cost(flip_bound, 10.0, o)
        for o in ORDERS
    }
    epsilon_df = spark.read.parquet(f"{output}/private/epsilon").filter(
        "labelling_id = 1"
    )
    assert_rows(epsilon_df, [(1, 2000, num_answered, *brute.best_epsilon(costs))])


@pytest.mark.parametrize("classes", [2, 10, 100])
@pytest.mark.parametrize("sigma", [0.3, 1.0, 2.5, 6.7, *labellings.SIGMA_GRID[::9]])
def test_local_sensitivity_is_non_decreasing_toward_maximum_from_both_sides(
    sigma, classes
):
    curves = CostCurves(sigma, classes, np.array(ORDERS))
    unanimous_and_uniform = Histograms(
        np.vstack(
            [unanimous_histogram(1200, classes), np.full(classes, 1200 // classes)]
        )
    )
    for max_sensitivity, sensitivities in zip(
        curves.steepest_step, curves.sensitivities(unanimous_and_uniform, 1200)
    ):
        assert (
            sensitivities[0, -1] == max_sensitivity
            and sensitivities.max() <= max_sensitivity * (1 + 1e-9) < 2 / sigma**2
        )
        assert np.diff(sensitivities).min() >= -1e-9 * max_sensitivity


def test_extreme_noise_gives_finite_epsilon_and_smooth_sensitivity(spark, tables):
    assert all(
        0 < row.epsilon < math.inf
        for row in jobs.gnmax_epsilon_smooth(spark, tables).collect()
    )
    assert all(
        0 <= row.smooth_sensitivity < math.inf
        for row in jobs.smooth_sensitivity(spark, tables).collect()
    )


def test_calibrated_sigma_meets_target_epsilon_without_wasting_budget(
    spark, small, make_tables
):
    calibrated = jobs.calibrate_sigma(spark, small).collect()
    queries = read_rows(small, "saved_votes", once_by="query_id")
    assert len(calibrated) == 3 * len({query["labelling_id"] for query in queries})
    assert all(
        0 < row.achieved_eps <= row.target_eps and row.sigma == round(row.sigma, 2)
        for row in calibrated
    )
    assert all(
        row.sigma == row.worst_case_sigma
        for row in calibrated
        if not row.data_dependent
    )
    assert any(row.sigma < row.worst_case_sigma for row in calibrated)

    def compute_epsilons(settings):
        queries_by_labelling = {
            i: [
                (query["votes"], sigma)
                for query in queries
                if query["labelling_id"] == labelling_id
            ]
            for i, (labelling_id, sigma) in enumerate(settings)
        }
        rows = collect_by_key(
            jobs.gnmax_epsilon_smooth(
                spark, make_tables(saved_votes=saved_votes(queries_by_labelling))
            ),
            "labelling_id",
        )
        return [rows[i].epsilon for i in queries_by_labelling]

    assert compute_epsilons(
        (row.labelling_id, row.sigma) for row in calibrated
    ) == pytest.approx([r.achieved_eps for r in calibrated])
    # Epsilon is discontinuous where an order becomes data-dependent. Unused budget is allowed only just above such a point.
    under_budget = [
        row
        for row in calibrated
        if row.achieved_eps < row.target_eps - 0.1 and row.status != "at_floor"
    ]
    lower_noise_epsilons = compute_epsilons(
        (row.labelling_id, min(row.sigma / 1.01, row.sigma - 0.01))
        for row in under_budget
    )
    assert all(
        epsilon > row.target_eps
        for epsilon, row in zip(lower_noise_epsilons, under_budget)
    )


def test_sigma_search_converges_in_few_passes_and_builds_curves_once(
    spark, small, monkeypatch
):
    try_sigmas, passes = calibration._try_sigmas, []

    def spy_try_sigmas(blocks_df, trials_df, *args):
        cached_sigmas = {sigma for sigma, _ in args[-1]._landmarks.value}
        passes.append([row.sigma in cached_sigmas for row in trials_df.collect()])
        return try_sigmas(blocks_df, trials_df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(calibration, "_try_sigmas", spy_try_sigmas)
        patch.setattr(calibration, "TASK_QUERIES", 0)
        calibrated = jobs.calibrate_sigma(spark, small).collect()
    num_searches = sum(row.data_dependent for row in calibrated)
    assert (
        len(passes) <= 3
        and sum(map(len, passes)) < 10 * num_searches
        and all(map(all, passes[1:]))
    )
    assert_rows(jobs.calibrate_sigma(spark, small), calibrated)

    sizes = sorted({row.queries for row in calibrated if row.data_dependent})
    monkeypatch.setattr(calibration, "TASK_QUERIES", sizes[(len(sizes) - 1) // 2])
    monkeypatch.setattr("veilframe.runtime.BROADCAST_BYTES", 0)
    monkeypatch.setattr(labellings, "BLOCK_HISTOGRAMS", 60)
    assert sizes[0] <= calibration.TASK_QUERIES < sizes[-1]
    assert_rows(jobs.calibrate_sigma(spark, small), calibrated)


def test_tail_only_calibration_stops_at_epsilon_peak(spark, make_tables):
    tables = make_tables(
        saved_votes=saved_votes(
            {1: [(votes, 1.0) for votes in random_votes(200, 1000, 0.9)]}
        )
    )
    peak = jobs.sigma_sweep(spark, tables).orderBy(F.desc("epsilon")).first()
    tail_only, full_range = (
        jobs.calibrate_sigma(spark, tables, targets=(8.0,), tail_only=flag).first()
        for flag in (True, False)
    )
    assert (
        tail_only.sigma == peak.trial_sigma
        and peak.epsilon <= tail_only.achieved_eps < 8 - 0.1
    )
    # All vote margins are large, so epsilon stays below the target down to the minimum sigma.
    assert full_range.sigma == calibration.MIN_SIGMA and full_range.achieved_eps <= 8
    custom_floor = jobs.calibrate_sigma(
        spark, tables, targets=(8.0,), least_sigma=2.5
    ).first()
    assert custom_floor.sigma == 2.5 and {
        tail_only.status,
        full_range.status,
        custom_floor.status,
    } == {"at_floor"}


def test_calibration_uses_closed_form_for_small_ensembles_and_flags_unattainable_targets(
    spark, make_tables
):
    tables = make_tables(
        saved_votes=saved_votes({1: [(pad_to_ten_classes(40, 10), 1.0)] * 1000})
    )
    calibrated_df = jobs.calibrate_sigma(
        spark, tables, targets=(0.01, 1.0, 4.0, 8.0)
    ).select("target_eps", "sigma", "status")
    assert_rows(
        calibrated_df,
        [
            (0.01, None, "unattainable"),
            (1, 219.17, "met"),
            (4, 58.0, "met"),
            (8, 30.91, "met"),
        ],
    )


def test_missing_ledger_cost_is_not_treated_as_zero(spark, make_tables):
    curves = {
        1: [[(5.0, 0.001)]],
        2: [
            [(2.0, 1.0), (3.0, 2.0), (3.0, 4.0), (3.0, math.inf), (1.0, 0.0)],
            [(3.0, 1.0), (2.0, math.nan), (8.0, 0.0)],
        ],
        3: [[(2.0, 1.0)], []],
        4: [[(2.0, -1.0), (math.inf, 1.0), (math.nan, 1.0), (None, 1.0), (2.0, None)]],
    }
    rows = [
        {
            "charge_id": 10 * subject_id + i,
            "subject_id": subject_id,
            "curve": [{"rdp_order": o, "rdp": r} for o, r in curve],
        }
        for subject_id, charges in curves.items()
        for i, curve in enumerate(charges)
    ] + [
        {"charge_id": 0, "subject_id": 5},
        {"charge_id": 1, "subject_id": 5, "curve": [None]},
    ]
    expected = [
        (1, 1, 1, 2.879231366242557, 5),
        (2, 2, 1, 5 + math.log(1e5) / 2, 3),
        (3, 2, 0, None, None),
        (4, 1, 0, None, None),
        (5, 2, 0, None, None),
    ]
    assert_rows(
        jobs.ledger_epsilon(spark, make_tables(privacy_ledger=rows * 2)), expected
    )


def test_sampled_gaussian_epsilon(spark):
    settings = [
        (0.1, 50, 1.3),
        (0.001, 100_000, 0.8),
        (1.0, 10, 4.0),
        (0.5, 1, 900.0),
        (0.99, 5000, 0.4),
    ]
    df = create_local_table(
        spark,
        [*settings, (0.1, 5, None), (0.0, 5, 1.0)],
        "rate double, steps bigint, noise double",
    )
    epsilons = [
        value
        for (value,) in collect_rows(
            df.select(sampled_gaussian.epsilon_spent("rate", "steps", "noise"))
        )
    ]
    assert epsilons[:5] == pytest.approx(
        [brute.sampled_gaussian_epsilon(*setting) for setting in settings], rel=1e-8
    )
    assert epsilons[5:] == [None, None]


def test_dpsgd_calibration_finds_minimum_noise_multiplier(spark, make_tables):
    columns = ["train_rows", "batch_size", "epochs", "target_eps"]
    settings = [
        (60_000, 64, 100, 1.0),
        (125_000, 256, 10, 8.0),
        (10, 64, 3, 4.0),
        (1000, 100, 5, 0.023),
        (1000, 9, 5, 300.0),
    ]
    edge_cases = [(1000, 100, 5, 0.02), (None, 64, 1, 1.0), (100, 64, 0, 1.0)]
    rows = [
        {"method": "dpsgd", **dict(zip(columns, setting))}
        for setting in settings * 2 + edge_cases
    ]
    actual = collect_by_key(
        jobs.dpsgd_noise_calibration(spark, make_tables(run_results=rows)), *columns
    )
    assert (
        set(actual) == {*settings, edge_cases[0]}
        and actual[edge_cases[0]].noise_multiplier is None
    )
    for train_rows, batch_size, epochs, target_eps in settings:
        row, rate = actual[train_rows, batch_size, epochs, target_eps], min(
            1, batch_size / train_rows
        )
        assert row.n_steps == epochs * math.ceil(train_rows / batch_size)
        achieved_eps, lower_noise_eps = (
            brute.sampled_gaussian_epsilon(rate, row.n_steps, row.noise_multiplier * f)
            for f in (1, 0.9995)
        )
        assert achieved_eps <= target_eps < lower_noise_eps

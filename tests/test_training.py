"""Test training and scoring against NumPy reference implementations on every size-dependent code path."""

import itertools
import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.support import assert_rows, collect_by_key, read_rows
from veilframe import runtime
from veilframe.functions.noise import make_rng
from veilframe.learning import blocks, data_parallel, legs, network, scoring
from veilframe.learning.private_descent import DPSGDConfig, PrivateRun, train_dp_sgd
from veilframe.learning.sgd import (
    NonPrivateRun,
    TrainingConfig,
    fit_across_tasks,
    fit_classifiers,
)
from veilframe.plans import census, images
from veilframe.runtime import create_local_table

SEED = "made up for the tests"
RUN_SCHEMA = (
    "dataset string, run int, examples bigint, width int, centre array<double>, gain array<double>, "
    "epochs int, step_size double, noise_multiplier double"
)


def make_examples_df(spark, **datasets):
    rows = [
        (name, 2**33 + index, row.tolist(), int(label), len(labels))
        for name, (features, labels) in datasets.items()
        for index, (row, label) in enumerate(zip(features, labels))
    ]
    return create_local_table(
        spark,
        rows,
        "dataset string, example_id bigint, features array<double>, label int, examples bigint",
    )


def make_blobs(num_examples, num_features, seed):
    rng = np.random.default_rng(seed)
    labels = rng.integers(3, size=num_examples)
    return (
        4 * np.eye(3, num_features)[labels]
        + rng.normal(size=(num_examples, num_features)),
        labels,
    )


def make_identity_scaling(spark, *datasets):
    return create_local_table(
        spark,
        [(name, [0.0], [1.0]) for name in datasets],
        "dataset string, centre array<double>, gain array<double>",
    )


def income_examples(tables):
    people = [
        row
        for row in read_rows(tables, "census_people")
        if row["target"] in (">50K", "<=50K")
    ]
    raw_features = np.array(
        [
            [
                row[name]
                for name in ("age", "education_num", "hours_per_week", "capital_gain")
            ]
            for row in people
        ],
        float,
    )
    x = np.nan_to_num((raw_features - [40, 10, 40, 0]) / [15, 3, 15, 5000]).clip(-3, 3)
    return np.c_[np.ones(len(x)), x], np.array(
        [1 if row["target"] == ">50K" else -1 for row in people]
    )


@pytest.mark.parametrize("layers", [[4, 3], [4, 5, 3], [4, 1]])
def test_gradients_match_finite_differences_and_are_clipped_per_example(layers):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(layers, rng)))
    inputs = rng.normal(size=(30, 4))
    labels = rng.integers(max(layers[-1], 2), size=30)

    def compute_losses(perturbed_weights):
        return network.cross_entropy(
            network.class_scores(perturbed_weights, layers, inputs), labels
        )

    example_gradients = np.stack(
        [
            (compute_losses(weights + step) - compute_losses(weights - step)) / 2e-6
            for step in 1e-6 * np.eye(len(weights))
        ],
        1,
    )
    norms = np.linalg.norm(example_gradients, axis=1, keepdims=True)
    assert network.gradient_sum(weights, layers, inputs, labels)[0] == pytest.approx(
        example_gradients.sum(0), abs=1e-6
    )
    clipped_sum, num_clipped = network.gradient_sum(
        weights, layers, inputs, labels, clip_norm=0.7
    )
    assert clipped_sum == pytest.approx(
        (example_gradients * 0.7 / np.maximum(norms, 0.7)).sum(0), abs=1e-6
    )
    assert 0 < num_clipped == (norms > 0.7).sum() < 30
    assert not network.gradient_sum(
        weights, layers, inputs[:0], labels[:0], clip_norm=0.7
    )[0].any()


def drop_timing(models_df):
    return models_df.drop("seconds")


def record_rows_per_task(monkeypatch):
    """Return a list that collects the per-task row counts of each subsequent training step."""
    original_task_gradients = data_parallel._task_gradients
    row_counts = []

    def task_gradients_spy(sample_df, *args):
        row_counts.append(
            [
                row["count"]
                for row in sample_df.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return original_task_gradients(sample_df, *args)

    monkeypatch.setattr(data_parallel, "_task_gradients", task_gradients_spy)
    return row_counts


@pytest.mark.parametrize("count", [1, 2, 97, 210])
def test_each_epoch_reshuffles_and_visits_every_example_once(count):
    run = NonPrivateRun(
        {"examples": count, "width": 1}, [], [40], TrainingConfig(batch_size=20)
    )
    batches = [run.batch(step).tolist() for step in range(1, run.steps + 1)]
    for epoch in itertools.batched(batches, run.steps_per_epoch):
        assert sorted(sum(epoch, [])) == list(range(count)) and {
            len(batch) for batch in epoch[:-1]
        } <= {20}
    assert (
        len({index for batch in batches if 0 in batch for index in batch})
        > 0.85 * count
    )


@pytest.mark.parametrize(
    ("hidden", "batch_size", "block_examples"), [(0, 16, 100), (8, 120, 25)]
)
def test_weights_are_independent_of_block_size(
    spark, monkeypatch, hidden, batch_size, block_examples
):
    """With small blocks, gradients for the two larger datasets are aggregated across multiple tasks."""
    data = {
        "large": make_blobs(150, 5, 1),
        "middle": make_blobs(110, 5, 2),
        "small": make_blobs(20, 8, 3),
    }
    config = TrainingConfig(hidden, classes=3, batch_size=batch_size, step_size=0.07)
    expected = []
    hash_ordered_rows = (
        make_examples_df(spark, **data)
        .orderBy(F.expr(blocks.draw_sql(f"{blocks.derive_salt(0)}L")))
        .collect()
    )
    for name, (features, labels) in data.items():
        layers = network.layer_widths(features.shape[1], hidden, 3)
        weights = network.initial_weights(layers, make_rng(0, name))
        velocity = 0
        example_indices = np.array(
            [row.example_id - 2**33 for row in hash_ordered_rows if row.dataset == name]
        )
        run = NonPrivateRun({"examples": len(labels), "width": 1}, [], [2], config)
        for epoch in (1, 2):
            stride, offset, *_ = run.draw(epoch * run.steps_per_epoch)
            order = example_indices[
                np.argsort((stride * np.arange(len(labels)) + offset) % len(labels))
            ]
            for batch in np.split(order, range(batch_size, len(order), batch_size)):
                gradient, _ = network.gradient_sum(
                    weights, layers, features[batch], labels[batch]
                )
                velocity = 0.9 * velocity + gradient / len(batch)
                weights = weights - 0.07 * velocity
        expected.append((name, 2, len(labels), weights.tolist()))
    monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 60)
    for block_size in (blocks.BLOCK_EXAMPLES, block_examples):
        monkeypatch.setattr(blocks, "BLOCK_EXAMPLES", block_size)
        models_df = fit_classifiers(
            make_examples_df(spark, **data),
            ["dataset"],
            make_identity_scaling(spark, *data),
            [2],
            config,
        )
        assert_rows(
            models_df.select("dataset", "epoch", "examples", "weights"), expected
        )


@pytest.mark.parametrize("private", [False, True])
def test_distributed_training_is_independent_of_task_count(spark, monkeypatch, private):
    examples_df = make_examples_df(spark, a=make_blobs(600, 4, 1))
    results = []
    runs_df = create_local_table(
        spark,
        [("a", run, 600, 4, [0.0], [1.0], 2, 0.3, 1.0) for run in range(9)],
        RUN_SCHEMA,
    )
    for num_tasks in (2, 5):
        monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 600 // num_tasks)
        with monkeypatch.context() as patch:
            row_counts = record_rows_per_task(patch)
            if private:
                results.append(
                    train_dp_sgd(
                        examples_df,
                        runs_df,
                        ["dataset", "run"],
                        DPSGDConfig(3, sample_rate=0.5),
                        SEED,
                    )
                )
            else:
                results.append(
                    fit_across_tasks(
                        examples_df,
                        ["dataset"],
                        make_identity_scaling(spark, "a"),
                        [2],
                        TrainingConfig(4, 3, None),
                    )
                )
        # Each example is sent at most once per step, regardless of the number of runs.
        assert [len(step) for step in row_counts] == [num_tasks] * 4 and all(
            300 <= sum(step) <= 600 for step in row_counts
        )
    assert_rows(drop_timing(results[0]), drop_timing(results[1]).collect())


def test_batch_sampling_uses_codegen_and_limits_task_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 10)
    monkeypatch.setattr(runtime, "parallelism", lambda _: 40)
    original_task_gradients = data_parallel._task_gradients
    partition_counts = []

    def task_gradients_spy(sample_df, *args):
        sample_df.explain()
        partition_counts.append(sample_df.rdd.getNumPartitions())
        return original_task_gradients(sample_df, *args)

    monkeypatch.setattr(data_parallel, "_task_gradients", task_gradients_spy)
    examples_df = make_examples_df(
        spark, a=make_blobs(300, 4, 1), b=make_blobs(300, 4, 2)
    )
    runs = [
        (name, run, 300, 4, [0.0], [1.0], 1, 0.3, 1.0) for run, name in enumerate("aab")
    ]
    train_dp_sgd(
        examples_df,
        create_local_table(spark, runs, RUN_SCHEMA),
        ["dataset", "run"],
        DPSGDConfig(3, sample_rate=0.5),
        SEED,
    )
    plans = capsys.readouterr().out
    assert (
        "*(1) Filter" in plans
        and "lambdafunction" not in plans
        and partition_counts == [8, 8]
    )


def test_non_private_step_sends_one_binary_value_per_example(spark, monkeypatch):
    original_task_gradients = data_parallel._task_gradients
    calls = []

    def task_gradients_spy(sample_df, *args):
        calls.append(([dtype for _, dtype in sample_df.dtypes], sample_df.count()))
        return original_task_gradients(sample_df, *args)

    monkeypatch.setattr(data_parallel, "_task_gradients", task_gradients_spy)
    examples_df = make_examples_df(
        spark, a=make_blobs(60, 4, 1), b=make_blobs(40, 7, 2)
    )
    fit_across_tasks(
        examples_df,
        ["dataset"],
        make_identity_scaling(spark, "a", "b"),
        [1],
        TrainingConfig(0, 3, None),
    )
    assert calls == [(["binary"], 50)] * 2


def test_per_run_batches_are_preserved_across_multiple_bitmasks(spark, monkeypatch):
    monkeypatch.setattr(data_parallel, "_MASK_BITS", 2)
    examples_df = make_examples_df(
        spark, a=make_blobs(60, 4, 1), b=make_blobs(60, 4, 2)
    )
    config = DPSGDConfig(3, sample_rate=0.5)
    runs = [
        (name, run, 60, 4, [0.0], [1.0], 1, 0.3, 1.0) for run, name in enumerate("aaab")
    ]
    joint_df, standalone_df = (
        drop_timing(
            train_dp_sgd(
                examples_df,
                create_local_table(spark, runs, RUN_SCHEMA),
                ["dataset", "run"],
                config,
                SEED,
                together=together,
            )
        )
        for together in (True, False)
    )
    assert_rows(joint_df, standalone_df.collect())


def measure_fetched_bytes(spark, monkeypatch, num_runs, descent):
    """Train with 4 and 8 tasks, assert the models match, and return the bytes collected to the driver for each."""
    examples_df = make_examples_df(spark, a=make_blobs(80, 400, 1))
    models = []
    fetched_bytes = []
    num_runs = create_local_table(
        spark,
        [("a", run, 80, 400, [0.0], [1.0], 2, 0.3, 1.0) for run in range(num_runs)],
        RUN_SCHEMA,
    )
    original_to_arrow = type(examples_df).toArrow

    def to_arrow_spy(df):
        result = original_to_arrow(df)
        fetched_bytes[-1] += result.nbytes
        return result

    monkeypatch.setattr(type(examples_df), "toArrow", to_arrow_spy)
    for num_tasks in (4, 8):
        monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 80 // num_tasks)
        fetched_bytes.append(0)
        models.append(
            drop_timing(
                train_dp_sgd(examples_df, num_runs, ["dataset", "run"], descent, SEED)
            )
        )
    assert_rows(models[0], models[1].collect())
    return fetched_bytes


def test_network_gradient_is_collected_once_per_step_regardless_of_task_count(
    spark, monkeypatch
):
    bytes_4_tasks, bytes_8_tasks = measure_fetched_bytes(
        spark, monkeypatch, 1, DPSGDConfig(3, hidden=128)
    )
    assert bytes_4_tasks == bytes_8_tasks < 2 * 13 * (401 * 128 + 129 * 3)


def test_grid_gradients_are_collected_once_per_step_regardless_of_task_count(
    spark, monkeypatch
):
    bytes_4_tasks, bytes_8_tasks = measure_fetched_bytes(
        spark, monkeypatch, 9, DPSGDConfig(10)
    )
    assert bytes_4_tasks == bytes_8_tasks < 2 * 13 * 9 * 4010


def test_runs_are_timed_separately_and_match_standalone_training(spark):
    examples_df = make_examples_df(
        spark, wide=make_blobs(600, 400, 1), narrow=make_blobs(20, 4, 2)
    )
    config = DPSGDConfig(3, hidden=64)
    shapes = {"wide": (600, 400), "narrow": (20, 4)}
    runs = [
        (name, epochs, *shapes[name], [0.0], [1.0], epochs, 0.1, 1.0)
        for name in shapes
        for epochs in (1, 6)
    ]
    runs = create_local_table(spark, runs, RUN_SCHEMA)
    start_time = time.perf_counter()
    models_df = train_dp_sgd(examples_df, runs, ["dataset", "run"], config, SEED)
    elapsed = time.perf_counter() - start_time
    seconds = {
        key: row.seconds
        for key, row in collect_by_key(models_df, "dataset", "run", "epoch").items()
    }
    assert all(
        seconds[name, 6, epoch] > seconds[name, 6, epoch - 1] > 0
        for name in shapes
        for epoch in range(2, 7)
    )
    assert seconds["wide", 6, 6] > seconds["narrow", 6, 6]
    assert sum(seconds[name, run, run] for name in shapes for run in (1, 6)) < elapsed
    standalone_df = train_dp_sgd(
        examples_df, runs, ["dataset", "run"], config, SEED, together=False
    )
    assert_rows(
        drop_timing(standalone_df.filter("epoch = run")),
        drop_timing(models_df.filter("epoch = run")).collect(),
    )


@pytest.mark.parametrize("hidden", [0, 16])
def test_models_for_large_and_small_datasets_train_independently(
    spark, monkeypatch, hidden
):
    config = TrainingConfig(hidden, classes=3, batch_size=16)
    scaling_df = make_identity_scaling(spark, "large", "small")
    train_df = make_examples_df(
        spark, large=make_blobs(1000, 5, 1), small=make_blobs(60, 8, 2)
    )
    models_df = fit_classifiers(train_df, ["dataset"], scaling_df, [2, 8], config)
    assert_rows(
        models_df.select("dataset", "epoch", "examples"),
        [
            (name, epoch, size)
            for name, size in (("large", 1000), ("small", 60))
            for epoch in (2, 8)
        ],
    )
    test_df = make_examples_df(
        spark, large=make_blobs(500, 5, 3), small=make_blobs(500, 8, 4)
    )
    scores = collect_by_key(
        scoring.evaluate(test_df, models_df, ["dataset", "epoch"]), "dataset", "epoch"
    )
    assert scores["large", 8].accuracy > 0.97 and scores["small", 8].accuracy > 0.95
    assert scores["large", 8].loss < scores["large", 2].loss

    standalone_df = fit_classifiers(
        train_df.filter("dataset = 'small'"), ["dataset"], scaling_df, [2, 8], config
    )
    assert_rows(
        drop_timing(standalone_df),
        drop_timing(models_df).filter("dataset = 'small'").collect(),
        tolerance=0,
    )
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    reordered_df = train_df.orderBy(F.desc("example_id")).repartition(5)
    assert_rows(
        drop_timing(
            fit_classifiers(reordered_df, ["dataset"], scaling_df, [2, 8], config)
        ),
        drop_timing(models_df).collect(),
    )


@pytest.mark.parametrize("limit", [500, runtime.BROADCAST_BYTES])
def test_gradient_descent_with_momentum_matches_numpy_reference(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 64)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    data = {"a": make_blobs(300, 4, 1), "b": make_blobs(50, 6, 2)}
    settings = [
        (name, epochs, len(y), x.shape[1], [0.5], [2.0], epochs, 0.3, 0.0)
        for name, (x, y) in data.items()
        for epochs in (1, 3)
    ]
    models_df = train_dp_sgd(
        make_examples_df(spark, **data),
        create_local_table(spark, settings, RUN_SCHEMA),
        ["dataset", "run"],
        DPSGDConfig(3),
    )
    expected = []
    for name, run, num_examples, num_features, *_ in settings:
        weights = np.zeros(3 * num_features + 3)
        velocity = 0
        for epoch in range(1, run + 1):
            gradient, _ = network.gradient_sum(
                weights,
                [num_features, 3],
                (data[name][0] - 0.5) * 2,
                data[name][1],
                1.0,
            )
            velocity = 0.9 * velocity + gradient / num_examples
            weights = weights - 0.3 * velocity
            expected.append((name, run, epoch, weights.tolist()))
    assert_rows(models_df.select("dataset", "run", "epoch", "weights"), expected)


def test_each_step_adds_independent_noise_once_with_configured_stddev(
    spark, monkeypatch
):
    monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 10)
    zeros_df = make_examples_df(spark, a=(np.zeros((80, 1000)), np.zeros(80)))
    runs_df = create_local_table(
        spark,
        [("a", run, 80, 1000, [0.0], [1.0], 2, 1.0, 3.0) for run in (0, 1)],
        RUN_SCHEMA,
    )
    config = DPSGDConfig(4, sample_rate=0.5, clip_norm=2.0, momentum=0)
    models = collect_by_key(
        train_dp_sgd(zeros_df, runs_df, ["dataset", "run"], config, SEED),
        "run",
        "epoch",
    )
    first_epoch, second_epoch, other_run = (
        np.array(models[key].weights[:4000]) * 40 for key in ((0, 1), (0, 2), (1, 1))
    )
    updates = np.stack([first_epoch, second_epoch - first_epoch, other_run])
    assert updates.std(axis=1) == pytest.approx(
        [3.0 * 2.0 * math.sqrt(2)] * 3, rel=0.04
    )
    assert np.abs(np.corrcoef(updates) - np.eye(3)).max() < 0.06


def test_examples_are_sampled_independently_at_configured_rate(spark, monkeypatch):
    monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 300)
    # With one-hot features and a tiny step size, each weight is proportional to how often its example was sampled.
    examples_df = make_examples_df(spark, a=(np.eye(1200), np.ones(1200)))
    runs_df = create_local_table(
        spark, [("a", 0, 1200, 1200, [0.0], [1.0], 2, 1e-9, 0.0)], RUN_SCHEMA
    )
    model = (
        train_dp_sgd(
            examples_df,
            runs_df,
            ["dataset"],
            DPSGDConfig(1, sample_rate=0.25, momentum=0),
            SEED,
        )
        .filter("epoch = 2")
        .first()
    )
    sample_counts = np.array(model.weights[:-1]) / 1e-9 * 300 / 0.5
    assert sample_counts == pytest.approx(sample_counts.round(), abs=1e-4)
    assert (sample_counts.mean(), sample_counts.var()) == pytest.approx(
        (8 * 0.25, 8 * 0.25 * 0.75), rel=0.12
    )


def test_dp_sgd_sends_only_sampled_rows_to_python_and_matches_single_task(
    spark, monkeypatch
):
    examples_df = make_examples_df(
        spark, a=make_blobs(2000, 4, 1), unused=make_blobs(500, 4, 2)
    )
    config = DPSGDConfig(3, sample_rate=0.1)
    runs_df = create_local_table(
        spark, [("a", 0, 2000, 4, [0.0], [1.0], 1, 0.3, 1.0)], RUN_SCHEMA
    )
    monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 2000)
    single_task_models = drop_timing(
        train_dp_sgd(examples_df, runs_df, ["dataset"], config, SEED)
    ).collect()
    monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 100)
    row_counts = record_rows_per_task(monkeypatch)
    assert_rows(
        drop_timing(train_dp_sgd(examples_df, runs_df, ["dataset"], config, SEED)),
        single_task_models,
    )
    assert list(map(sum, row_counts)) == pytest.approx([200] * 10, abs=50)


@pytest.mark.parametrize(
    ("count", "block", "jobs"), [(600, 2**19, 4), (600, 160, 8), (1, 2**19, 4)]
)
def test_small_batches_are_grouped_into_bounded_jobs_without_changing_weights(
    spark, monkeypatch, count, block, jobs
):
    examples_df = make_examples_df(spark, a=make_blobs(count, 4, 1))
    config = DPSGDConfig(3, sample_rate=1 / 12)
    runs_df = create_local_table(
        spark, [("a", 0, count, 4, [0.5], [2.0], 2, 0.3, 1.0)], RUN_SCHEMA
    )
    stepwise_models = drop_timing(
        train_dp_sgd(examples_df, runs_df, ["dataset"], config, SEED)
    ).collect()
    original_take_leg = legs._take_leg
    job_row_counts = []
    step_row_counts = record_rows_per_task(monkeypatch)
    monkeypatch.setattr(
        legs,
        "_take_leg",
        lambda sample_df, *args: job_row_counts.append(sample_df.count())
        or original_take_leg(sample_df, *args),
    )
    monkeypatch.setattr(legs, "_LEAST_EPOCH_STEPS", 3)
    monkeypatch.setattr(blocks, "BLOCK_EXAMPLES", block)
    assert_rows(
        drop_timing(
            train_dp_sgd(
                examples_df, runs_df, ["dataset"], config, SEED, together=False
            )
        ),
        stepwise_models,
    )
    assert not step_row_counts and job_row_counts == pytest.approx(
        [2 * count / jobs] * jobs, abs=50
    )


def test_multi_step_sampling_matches_configured_rate_regardless_of_task_count(
    spark, monkeypatch
):
    monkeypatch.setattr(legs, "SPANS_PER_EPOCH", 3)
    # With one-hot features and a tiny step size, each weight is proportional to how often its example was sampled.
    examples_df = make_examples_df(spark, a=(np.eye(1200), np.ones(1200)))
    config = DPSGDConfig(1, sample_rate=0.05, momentum=0)
    runs_df = create_local_table(
        spark, [("a", 0, 1200, 1200, [0.0], [1.0], 2, 1e-9, 0.0)], RUN_SCHEMA
    )
    models = []
    for min_task_examples in (300, 1200):
        monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", min_task_examples)
        models.append(
            train_dp_sgd(
                examples_df, runs_df, ["dataset"], config, SEED, together=False
            )
            .filter("epoch = 2")
            .first()
        )
    sample_counts = np.array(models[0].weights[:-1]) / 1e-9 * 60 / 0.5
    assert models[0].weights == models[1].weights and sample_counts == pytest.approx(
        sample_counts.round(), abs=1e-4
    )
    assert (sample_counts.mean(), sample_counts.var()) == pytest.approx(
        (40 * 0.05, 40 * 0.05 * 0.95), rel=0.12
    )


def test_multi_step_sampling_is_independent_across_steps():
    settings = {
        "dataset": "a",
        "examples": 400_000,
        "width": 1,
        "epochs": 1,
        "noise_multiplier": 1.0,
    }
    run = PrivateRun(settings, DPSGDConfig(3, sample_rate=0.2), SEED)
    inclusion_masks = np.zeros(400_000, int)
    for step_index, batch in enumerate(
        run.deal(range(1, 5), round(400_000 * (run.draw(1, 4)[1] / 2**64 + 0.5)))
    ):
        assert len(set(batch)) == len(batch)
        inclusion_masks[batch] += 2**step_index
    expected = np.array(
        [400_000 * 0.2 ** n.bit_count() * 0.8 ** (4 - n.bit_count()) for n in range(16)]
    )
    assert (
        np.abs(np.bincount(inclusion_masks) - expected) < 4 * np.sqrt(expected)
    ).all()
    assert [len(batch) for batch in run.deal(range(1, 4), 0)] == [0, 0, 0]


def test_configured_step_size_is_used_regardless_of_noise_scale(spark, tiny):
    small_step_model, large_step_model = (
        census.rdp_gradient_descent(
            spark, tiny, budgets=(1e-9,), iterations=1, step_size=step_size, seed=SEED
        ).first()
        for step_size in (0.5, 5000.0)
    )
    for row, step_size in ((small_step_model, 0.5), (large_step_model, 5000.0)):
        assert (
            0.3
            < np.sqrt(np.mean(np.square(row.weights)))
            / (step_size * row.sigma / row.examples)
            < 2
        )


def test_dpsgd_logistic_rejects_unattainable_target_epsilon(spark, tiny):
    with pytest.raises(ValueError, match="no noise meets"):
        census.dpsgd_logistic(spark, tiny, targets=(0.01, 1.0))


def test_cache_eviction_between_steps_does_not_change_weights(spark, monkeypatch):
    monkeypatch.setattr(data_parallel, "LEAST_TASK_EXAMPLES", 50)
    examples_df = make_examples_df(spark, a=make_blobs(300, 4, 1))
    config = DPSGDConfig(3, sample_rate=0.5)
    runs_df = create_local_table(
        spark, [("a", 0, 300, 4, [0.0], [1.0], 2, 0.3, 1.0)], RUN_SCHEMA
    )
    expected = drop_timing(
        train_dp_sgd(examples_df, runs_df, ["dataset"], config, SEED)
    ).collect()
    original_add_up = data_parallel._add_up
    evicted_rdd_ids = []

    def evict_cache_and_aggregate(*args):
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return original_add_up(*args)

    monkeypatch.setattr(data_parallel, "_add_up", evict_cache_and_aggregate)
    assert_rows(
        drop_timing(train_dp_sgd(examples_df, runs_df, ["dataset"], config, SEED)),
        expected,
        tolerance=0,
    )
    assert len(evicted_rdd_ids) >= 3


def test_scoring_without_a_broadcast_gives_the_same_rows(spark, tiny, monkeypatch):
    expected_predictions = images.ensemble_predict(spark, tiny).collect()
    expected_gradient = images.dp_gradient(spark, tiny, seed=SEED).collect()
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 15_000)
    monkeypatch.setattr(scoring, "TILE_EXAMPLES", 10)
    assert_rows(images.ensemble_predict(spark, tiny), expected_predictions)
    assert_rows(images.dp_gradient(spark, tiny, seed=SEED), expected_gradient)


@pytest.mark.parametrize("limit", [runtime.BROADCAST_BYTES, 1000])
def test_votes_are_aggregated_per_ensemble_across_tiles(spark, monkeypatch, limit):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    data = {"a": make_blobs(40, 4, 1), "b": make_blobs(7, 4, 2)}
    rng = np.random.default_rng(3)
    # The first model has all-zero weights, so its scores always tie and resolve to class 0.
    weights = np.vstack([np.zeros(15), rng.normal(size=(19, 15))])
    ensembles = [0, None] * 10
    rows = [
        ("a", ensemble, [4, 3], [0.0], [1.0], params.tolist())
        for ensemble, params in zip(ensembles, weights)
    ]
    models_df = create_local_table(
        spark, rows, f"dataset string, ensemble int, {blocks.MODEL_SCHEMA}"
    )
    predictions = np.array(
        [
            (data["a"][0] @ params[:12].reshape(3, 4).T + params[12:]).argmax(axis=1)
            for params in weights
        ]
    )
    expected = [
        (
            "a",
            ensembles[offset],
            2**33 + index,
            np.bincount(votes, minlength=3).tolist(),
        )
        for offset in (0, 1)
        for index, votes in enumerate(predictions[offset::2].T)
    ]
    assert_rows(
        scoring.count_votes(
            make_examples_df(spark, **data), models_df, ["dataset", "ensemble"], 3
        ),
        expected,
    )


def test_private_gradient_is_the_clipped_sum_plus_unit_variance_noise(spark, small):
    release = collect_by_key(
        images.dp_gradient(spark, small, seed=SEED), "dataset", "class_no", "input_no"
    )
    train_images = [
        row
        for row in read_rows(small, "labelled_images")
        if row["split"] == "train" and row["label"] in range(10)
    ]
    for model in (
        row for row in read_rows(small, "teacher_models") if row["teacher_no"] == 0
    ):
        weight_matrix = np.c_[np.reshape(model["weights"], (10, -1)), model["bias"]]
        clipped_sum, norms = 0, []
        for row in train_images:
            if (
                row["dataset"] == model["dataset"]
                and len(row["pixels"] or []) == weight_matrix.shape[1] - 1
            ):
                inputs = np.append(np.array(row["pixels"]) / 255, 1)
                exp_logits = np.exp(weight_matrix @ inputs)
                gradient = np.outer(
                    exp_logits / exp_logits.sum() - np.eye(10)[row["label"]], inputs
                )
                norms.append(np.linalg.norm(gradient))
                clipped_sum += gradient / max(1, norms[-1])
        errors = np.array(
            [
                release[model["dataset"], *index].noisy_sum - value
                for index, value in np.ndenumerate(clipped_sum)
            ]
        )
        assert release[model["dataset"], 0, 0][3:5] == (
            len(norms),
            sum(norm > 1 for norm in norms),
        )
        assert math.sqrt((errors**2).mean()) == pytest.approx(1, abs=0.1)


def test_logistic_descent_matches_numpy_reference(spark, small):
    x, y = income_examples(small)
    weights, expected = np.zeros(5), []
    for iteration in range(1, 21):
        weights = weights - (-y / (1 + np.exp(y * (x @ weights)))) @ x / len(y)
        loss = np.log1p(np.exp(-y * (x @ weights))).mean()
        accuracy = ((x @ weights > 0) == (y > 0)).mean()
        expected.append((iteration, weights.tolist(), loss, accuracy))
    assert_rows(census.logistic_descent(spark, small), expected)


def test_private_income_models_are_accurate_and_within_budget(spark, small):
    x, y = income_examples(small)
    rdp_models = collect_by_key(
        census.rdp_gradient_descent(spark, small, seed=SEED), "epsilon_bar"
    )
    dpsgd_models = collect_by_key(
        census.dpsgd_logistic(spark, small, seed=SEED), "target_eps"
    )
    assert (set(rdp_models), set(dpsgd_models)) == ({0.01, 0.1, 1}, {1, 4, 8})
    for row in [*rdp_models.values(), *dpsgd_models.values()]:
        assert (
            row.examples == len(y)
            and 0.75 < row.accuracy == ((x @ row.weights > 0) == (y > 0)).mean()
        )
    for budget, row in rdp_models.items():
        assert (row.sigma, row.epsilon) == pytest.approx(
            (math.sqrt(50 / budget), budget + math.log(1e5) / 4)
        )
    for target_eps, row in dpsgd_models.items():
        assert row.achieved_eps == pytest.approx(
            brute.sampled_gaussian_epsilon(0.1, 50, row.noise_multiplier)
        )
        assert 0.99 * target_eps < row.achieved_eps <= target_eps


def test_private_model_depends_on_seed_but_not_row_order(spark, tiny, make_tables):
    reordered_tables = make_tables(census_people=read_rows(tiny, "census_people")[::-1])
    baseline_weights, reordered_weights, reseeded_weights = (
        census.rdp_gradient_descent(
            spark, tables, budgets=(1.0,), iterations=2, seed=seed
        )
        .first()
        .weights
        for tables, seed in ((tiny, SEED), (reordered_tables, SEED), (tiny, "another"))
    )
    assert baseline_weights == reordered_weights != reseeded_weights

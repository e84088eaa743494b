"""End-to-end tests for the image jobs: held-out accuracy, privacy budgets, restarts, failures and output files."""

import itertools
import json
import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.support import assert_rows, collect_by_key, read_rows
from veilframe.accounting.renyi import ORDERS
from veilframe.learning import scoring, sweeps, transfer
from veilframe.learning.blocks import as_examples
from veilframe.learning.teachers import EnsembleConfig, ensure_teachers
from veilframe.operators.images import usable
from veilframe.plans import images as jobs
from veilframe.plans import runs
from veilframe.plans.images.ensembles import teacher_folder
from veilframe.plans.images.preparation import read_images
from veilframe.plans.runs.records import load_study
from veilframe.sources import model_store, run_files, store

SEED = "made up for the tests"
DATASETS = ("critters", "glyphs", "plates")


def usable_ids(rows, split):
    ids = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["image_id"]):
        has_all_pixels = (
            len(row["pixels"] or []) == row["channels"] * row["height"] * row["width"]
        )
        if row["split"] == split and has_all_pixels and row["label"] in range(10):
            ids[row["dataset"]].append(row["image_id"])
    return ids


def read_json_records(folder):
    return [
        json.loads(line)
        for path in Path(folder).rglob("*.json")
        for line in path.read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def pictures(small):
    return read_rows(small, "labelled_images")


@pytest.fixture
def with_broken_datasets(pictures, make_tables):
    """Create one valid dataset, one with no usable test images, and one with no training images."""
    base_row = {"channels": 1, "height": 1, "width": 2, "pixels": [1, 2], "label": 1}
    broken_rows = [
        {"image_id": -n, "dataset": "untested", "split": "train", **base_row}
        for n in range(1, 9)
    ]
    broken_rows += [
        {"image_id": -n, "dataset": "untrained", "split": "test", **base_row}
        for n in range(9, 13)
    ]
    return make_tables(
        labelled_images=[row for row in pictures if row["dataset"] == "glyphs"]
        + broken_rows
    )


def test_normalization_uses_train_stats_and_zeroes_constant_channel(spark, make_tables):
    base_row = {"dataset": "d", "channels": 2, "height": 1, "width": 1}
    pixels = [
        ("train", [77, 0]),
        ("train", [77, 255]),
        ("train", [9]),
        ("train", None),
        ("test", [200, 255]),
    ]
    rows = [
        {"image_id": i, "split": split, "pixels": values, **base_row}
        for i, (split, values) in enumerate(pixels)
    ]
    tables = make_tables(
        labelled_images=rows + [{**rows[-1], "image_id": 9, "dataset": "untrained"}]
    )
    assert_rows(
        jobs.channel_stats(spark, tables),
        [("d", 0, 2, 77 / 255, 0.0), ("d", 1, 2, 0.5, 0.5)],
    )
    assert_rows(
        jobs.normalize_features(spark, tables).select("image_id", "features"),
        [(0, [0, -1]), (1, [0, 1]), (4, [0, 1])],
    )


def test_shards_are_contiguous_and_deletions_preserve_stable_assignments(
    spark, small, pictures, make_tables
):
    shards = collect_by_key(jobs.teacher_shards(spark, small), "image_id")
    for ids in usable_ids(pictures, "train").values():
        size = len(ids) // 50
        assert [shards[i][2:4] for i in ids] == [
            (p, p // size if p < 50 * size else None) for p in range(len(ids))
        ]
        stable_sizes = Counter(shards[i].stable_teacher_no for i in ids)
        assert all(
            abs(stable_sizes[teacher] - len(ids) / 50) < 4 * math.sqrt(len(ids) / 50)
            for teacher in range(50)
        )
    subset = jobs.teacher_shards(
        spark, make_tables(labelled_images=pictures[::40])
    ).collect()
    assert subset and all(
        row[3:] == (None, shards[row.image_id].stable_teacher_no) for row in subset
    )


def test_teachers_train_on_assigned_shards(spark, small, pictures):
    teachers = collect_by_key(
        jobs.train_teachers(spark, small), "dataset", "teacher_no"
    )
    train = usable_ids(pictures, "train")
    test = usable_ids(pictures, "test")
    for dataset in DATASETS:
        size, ensemble = len(train[dataset]) // 50, [
            teachers[dataset, teacher_no] for teacher_no in range(50)
        ]
        expected = [
            (
                size,
                train[dataset][n * size],
                train[dataset][(n + 1) * size - 1],
                len(test[dataset]),
            )
            for n in range(50)
        ]
        assert [row[2:6] for row in ensemble] == expected
        assert np.mean([row.test_accuracy for row in ensemble]) > 0.3


@pytest.mark.parametrize("stable", [False, True])
def test_retrains_only_teachers_with_changed_shards(
    spark, tiny, make_tables, output, stable
):
    def train_ensemble(rows):
        images = read_images(spark, make_tables(labelled_images=rows), ("glyphs",))
        return collect_by_key(
            ensure_teachers(
                images, output, EnsembleConfig([4], [3], stable_shards=stable)
            ),
            "teacher_no",
        )

    rows = read_rows(tiny, "labelled_images")
    ids = usable_ids(rows, "train")["glyphs"]
    baseline = train_ensemble(rows)
    assert sum(row.examples for row in baseline.values()) == (
        len(ids) if stable else len(ids) // 4 * 4
    )

    relabelled = train_ensemble(
        [
            {**row, "label": 9 - row["label"]} if row["image_id"] == ids[0] else row
            for row in rows
        ]
    )
    (changed,) = [
        teacher_no
        for teacher_no, row in relabelled.items()
        if row.weights != baseline[teacher_no].weights
    ]
    assert [teacher_no for teacher_no, row in relabelled.items() if not row.reused] == [
        changed
    ]

    after_removal = train_ensemble([row for row in rows if row["image_id"] != ids[0]])
    assert sum(not row.reused for row in after_removal.values()) == (1 if stable else 4)


def test_resume_trains_only_missing_and_partially_written_teachers(
    spark, tiny, output, tmp_path
):
    ensure_teachers(
        read_images(spark, tiny),
        str(tmp_path / "uninterrupted"),
        EnsembleConfig([5], [10]),
    )
    baseline = model_store.load_teachers(spark, str(tmp_path / "uninterrupted"))
    folder = teacher_folder(output)
    truncated_weights = F.expr("if(teacher_no = 2, slice(weights, 1, 100), weights)")
    model_store.save_teachers(
        baseline.filter("teacher_no IN (0, 2, 3)").withColumn(
            "weights", truncated_weights
        ),
        folder,
    )
    baseline.filter("teacher_no = 1").write.parquet(
        f"{folder}/_staging/never-committed"
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }

    resumed = jobs.resume_teachers(spark, tiny, output=output, teachers=5)
    expected = [
        (teacher_no, "kept" if teacher_no in (0, 3) else "trained", 1)
        for teacher_no in range(5)
    ]
    assert_rows(resumed.select("teacher_no", "action", "saved_models"), expected * 3)
    assert_rows(
        model_store.load_teachers(spark, folder).drop("seconds"),
        baseline.drop("seconds").collect(),
        tolerance=0,
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )
    assert_rows(
        jobs.resume_teachers(spark, tiny, output=output, teachers=5).select("action"),
        [("kept",)] * 15,
    )
    assert store.list_batches(spark, folder) == [0, 1]


def test_interrupted_run_keeps_committed_teacher_batches(
    spark, tiny, output, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    save_teachers = model_store.save_teachers
    monkeypatch.setattr(
        "veilframe.learning.teachers.WAVE_EXAMPLES_PER_CORE", 1000 / cores
    )

    def save_and_interrupt(*args):
        save_teachers(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(model_store, "save_teachers", save_and_interrupt)
        jobs.train_teachers(spark, tiny, output=output)
    resumed = jobs.resume_teachers(spark, tiny, output=output)
    assert_rows(
        resumed.select("action", "saved_models").distinct(),
        [("kept", 1), ("trained", 1)],
    )
    score_columns = ["dataset", "teacher_no", "test_accuracy"]
    assert_rows(
        resumed.select(*score_columns),
        jobs.train_teachers(spark, tiny).select(*score_columns).collect(),
    )


def test_image_scan_count_is_bounded_regardless_of_training_workload(
    spark, make_tables, output, monkeypatch
):
    base_row = {
        "dataset": "d",
        "split": "train",
        "channels": 1,
        "height": 1,
        "width": 2,
    }
    num_teachers = 8 * spark.sparkContext.defaultParallelism
    rows = [
        {"image_id": n, "pixels": [n % 251, n % 7], "label": n % 10, **base_row}
        for n in range(3 * num_teachers)
    ]
    images = read_images(spark, make_tables(labelled_images=rows))
    config = EnsembleConfig([num_teachers], [2])
    single_batch = (
        ensure_teachers(images, f"{output}/at_once", config).drop("seconds").collect()
    )
    monkeypatch.setattr("veilframe.learning.teachers.WAVE_EXAMPLES_PER_CORE", 1)
    assert_rows(
        ensure_teachers(images, f"{output}/waves", config).drop("seconds"),
        single_batch,
        tolerance=0,
    )
    assert len(single_batch) == num_teachers and store.list_batches(
        spark, f"{output}/waves"
    ) == [0, 1, 2, 3]


def test_jobs_share_stored_outputs_and_reject_corrupt_teacher_until_retrained(
    spark, small, output
):
    (row,) = jobs.stored_ensemble_student(
        spark, small, output=output, datasets=("glyphs",), seed=SEED
    ).collect()
    assert (
        row.teachers_loaded == 50
        and row.label_accuracy > 0.4
        and row.student_accuracy > 0.4
    )
    (record,) = read_json_records(f"{output}/student/private/metrics")
    assert (
        (record["batch_size"], record["lr"]) == (64, 0.01)
        and record["wall_time_s"] > 0
        and record["epsilon"] > 0
    )

    common_kwargs = {
        "store": f"{output}/store",
        "datasets": ("glyphs",),
        "step_size": 0.01,
    }
    student_kwargs = {
        "teachers_from": f"{output}/teachers",
        "seed": SEED,
        **common_kwargs,
    }
    corrupt_file = next(Path(teacher_folder(f"{output}/teachers")).rglob("*.parquet"))
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:2000])
    with pytest.raises(Exception, match="missing or unreadable"):
        jobs.train_student(spark, "no tables", **student_kwargs)
    with pytest.raises(FileNotFoundError):
        jobs.train_student(spark, "no tables", teachers=49, **student_kwargs)
    jobs.resume_teachers(
        spark, "no tables", output=f"{output}/teachers", **common_kwargs
    )
    assert (
        jobs.train_student(spark, "no tables", **student_kwargs)
        .first()
        .student_accuracy
        == row.student_accuracy
    )


def test_tuning_uses_the_given_batch_and_step_sizes(spark, make_tables):
    """With a constant pixel value, only the biases are updated and every batch has the same gradient."""
    base_row = {
        "dataset": "d",
        "channels": 1,
        "height": 1,
        "width": 1,
        "pixels": [9],
        "label": 0,
    }
    rows = [
        {"image_id": n, "split": "train" if n < 11 else "test", **base_row}
        for n in range(12)
    ]
    expected = []
    for (batch_size, steps), step_size in itertools.product(
        [(2, 6), (5, 2)], [0.01, 0.5]
    ):
        biases, velocity = np.zeros(10), 0
        for _ in range(steps):
            velocity = (
                0.9 * velocity + np.exp(biases) / np.exp(biases).sum() - np.eye(10)[0]
            )
            biases = biases - step_size * velocity
        expected.append(
            (
                "d",
                batch_size,
                step_size,
                5,
                steps,
                np.log(np.exp(biases).sum()) - biases[0],
                1.0,
            )
        )
    grid = {
        "teachers": 2,
        "epochs": 2,
        "batch_sizes": (2, 5),
        "step_sizes": (0.01, 0.5),
    }
    assert_rows(
        jobs.teacher_tuning_grid(spark, make_tables(labelled_images=rows), **grid),
        expected,
        1e-4,
    )


def test_student_labels_use_saved_teachers_and_separate_private_outputs(
    spark, small, pictures, output
):
    labelled = collect_by_key(
        jobs.student_labels(spark, small, output=output, seed=SEED), "image_id"
    )
    assert set(labelled) == {
        i for ids in usable_ids(pictures, "test").values() for i in ids[: len(ids) // 2]
    }
    votes = Counter(
        map(
            tuple,
            jobs.ensemble_predict(spark, small)
            .select("image_id", "predicted")
            .collect(),
        )
    )
    true_labels = {row["image_id"]: row["label"] for row in pictures}
    assert all(
        row[2:4] == ([votes[i, label] for label in range(10)], true_labels[i])
        for i, row in labelled.items()
    )
    assert (
        0.01
        < np.mean(
            [row.noisy_label != np.argmax(row.votes) for row in labelled.values()]
        )
        < 0.2
    )

    def read_output(table):
        return store.read_published(spark, f"{output}/{table}")

    releasable_columns = [
        "dataset",
        "image_id",
        "noisy_label",
        "dataset_folder",
        "sigma",
    ]
    assert read_output("releasable/noisy_labels").columns == releasable_columns
    assert_rows(
        read_output("releasable/noisy_labels").select("image_id", "noisy_label"),
        [(i, r.noisy_label) for i, r in labelled.items()],
    )
    assert read_output("private/clean_votes").count() == len(labelled)
    assert read_output("private/teacher_labels").count() == 50 * len(labelled)
    num_correct = sum(row.noisy_label == row.true_label for row in labelled.values())
    assert (
        read_output("private/label_accuracy").agg(F.sum("correct")).first()[0]
        == num_correct
    )


def test_student_needs_neither_training_images_nor_true_query_labels(
    spark, small, pictures, make_tables, output
):
    results = collect_by_key(
        jobs.train_student(spark, small, output=output, seed=SEED), "dataset"
    )
    for dataset, ids in usable_ids(pictures, "test").items():
        row = results[dataset]
        assert (row.queries, row.eval_images) == (
            len(ids) // 2,
            len(ids) - len(ids) // 2,
        )
        assert (
            row.label_accuracy > 0.75 and row.student_accuracy > 0.6 and row.epsilon > 0
        )
        worst_case, _ = brute.best_epsilon(
            {order: row.queries * order / 100 for order in ORDERS}
        )
        assert row.epsilon_worst_case == pytest.approx(worst_case)
    records = {
        record["dataset"]: record
        for record in read_json_records(f"{output}/private/metrics")
    }
    votes = (
        store.read_published(spark, f"{output}/private/clean_votes")
        .filter("dataset = 'glyphs'")
        .collect()
    )
    expected_eps, _ = brute.smooth_epsilon(
        [(row.votes, 10.0) for row in votes], [records["glyphs"]["optimal_order"]]
    )
    assert (
        records["glyphs"]["epsilon"]
        == results["glyphs"].epsilon
        == pytest.approx(expected_eps)
    )

    query_ids = {
        i for ids in usable_ids(pictures, "test").values() for i in ids[: len(ids) // 2]
    }
    masked = [
        {**row, "label": 0} if row["image_id"] in query_ids else row
        for row in pictures
        if row["split"] == "test"
    ]
    tables = make_tables(
        labelled_images=masked[::-1], teacher_models=read_rows(small, "teacher_models")
    )
    masked_results = jobs.train_student(spark, tables, seed=SEED).select(
        "dataset", "student_accuracy"
    )
    assert_rows(
        masked_results,
        [(dataset, row.student_accuracy) for dataset, row in results.items()],
    )


def test_knowledge_transfer_end_to_end(spark, with_broken_datasets, pictures, output):
    (row,) = jobs.teacher_student_run(
        spark,
        with_broken_datasets,
        output=output,
        sigma=1.5,
        hidden=32,
        student_epochs=60,
        seed=SEED,
    ).collect()
    assert (row.dataset, row.shard_images) == (
        "glyphs",
        len(usable_ids(pictures, "train")["glyphs"]) // 10,
    )
    assert row.label_accuracy > 0.85 and row.student_accuracy > 0.8
    assert_rows(
        store.read_published(spark, f"{output}/releasable/students").select("layers"),
        [([64, 32, 10],)],
    )


def test_ensemble_sweep_meets_epsilon_targets_and_records_failures(
    spark, with_broken_datasets, output
):
    settings = {
        "output": output,
        "teachers": (4, 100, 5000),
        "teacher_epochs": (5, 10),
        "seed": SEED,
    }
    sweep_df = jobs.teacher_student_sweep(spark, with_broken_datasets, **settings)
    outcomes = collect_by_key(
        sweep_df, "dataset", "nb_teachers", "teacher_epochs", "target_eps"
    )
    successful = {key: row for key, row in outcomes.items() if row.status == "OK"}
    assert set(successful) == set(
        itertools.product(["glyphs"], (4, 100), (5, 10), (1, 4, 8))
    )
    assert [row[6:] for key, row in outcomes.items() if key[3] is None] == [
        ("FAIL", None, None, None)
    ] * 14
    assert all(0 < row.achieved_eps <= row.target_eps for row in successful.values())
    assert (
        successful["glyphs", 100, 10, 8].accuracy
        > 0.6
        > successful["glyphs", 4, 10, 1].accuracy
    )

    student_keys = {(*key[:3], row.sigma) for key, row in successful.items()}
    released = spark.read.parquet(f"{output}/releasable/students")
    assert released.count() == len(student_keys) and "sigma" not in released.columns
    assert [
        len(record["curve"]) for record in read_json_records(f"{output}/private/curves")
    ] == [82] * 4
    assert_rows(
        jobs.teacher_student_sweep(spark, with_broken_datasets, **settings),
        outcomes.values(),
    )
    assert store.list_batches(spark, teacher_folder(output)) == [0]
    summary = run_files.parse_summaries(
        run_files.read_files(spark, f"{output}/private/summaries")
    )
    assert_rows(
        summary.select(
            "dataset", "nb_teachers", "epochs", "target_eps", "best_accuracy"
        ),
        [(*k, r.accuracy) for k, r in outcomes.items()],
    )


def load_statuses(spark, folder):
    return {row.status for row in load_study(spark, folder).collect()}


def test_sweep_isolates_failed_config_and_unattainable_target(
    spark, tiny, output, monkeypatch
):
    ensemble_votes = transfer.ensemble_votes
    failure_expr = "if(nb_teachers = 3, raise_error('broken on purpose'), true)"
    monkeypatch.setattr(
        transfer,
        "ensemble_votes",
        lambda *args: ensemble_votes(*args).filter(failure_expr),
    )
    grid = {
        "datasets": ("glyphs",),
        "teachers": (2, 3),
        "teacher_epochs": (1,),
        "targets": (0.01, 1.0),
    }
    outcomes = jobs.teacher_student_sweep(spark, tiny, output=output, **grid)
    expected = [(2, 0.01, "FAIL"), (2, 1.0, "OK"), (3, None, "FAIL")]
    assert_rows(outcomes.select("nb_teachers", "target_eps", "status"), expected)
    (error_status,) = load_statuses(spark, output) - {
        "OK",
        "FAIL: no noise meets the target",
    }
    assert error_status.startswith("FAIL: ") and "broken on purpose" in error_status


@pytest.mark.parametrize("sweep", [jobs.sgd_sweep, jobs.dpsgd_sweep])
def test_sweep_isolates_failed_dataset(spark, tiny, output, monkeypatch, sweep):
    original_follow = sweeps.follow
    failure_expr = "if(dataset = 'plates', raise_error('broken on purpose'), true)"
    monkeypatch.setattr(
        sweeps, "follow", lambda *args: original_follow(*args).filter(failure_expr)
    )
    outcomes = sweep(
        spark, tiny, output=output, datasets=("glyphs", "plates"), epochs=(1,)
    )
    assert_rows(
        outcomes.select("dataset", "status").distinct(),
        [("glyphs", "OK"), ("plates", "FAIL")],
    )
    (error_status,) = load_statuses(spark, output) - {"OK"}
    assert "broken on purpose" in error_status


def test_comparison_jobs_read_study_output_files(spark, with_broken_datasets, output):
    grid = {
        "epochs": (3, 6),
        "teachers": (20,),
        "targets": (8.0,),
        "batch_size": 128,
        "step_size": 0.02,
    }
    dp_settings = {"private_batch_size": 200, "private_step_size": 0.3, "seed": SEED}
    report = jobs.method_study_run(
        spark, with_broken_datasets, output=output, **grid, **dp_settings
    )
    report = collect_by_key(report, "method", "epochs")
    assert len(report) == 6 and {row.dataset for row in report.values()} == {"glyphs"}
    for (_, epochs), row in report.items():
        assert row.cost_points == pytest.approx(
            100 * (report["sgd", epochs].accuracy - row.accuracy)
        )

    study = load_study(spark, output)
    assert (
        len(collect_by_key(study, "run_id"))
        == runs.run_summary_load(spark, "no tables", sweeps=output).count()
        == 18
    )
    settings = (
        study.filter("status = 'OK'")
        .selectExpr("method", "batch_size", "lr", "wall_time_s > 0")
        .distinct()
    )
    assert_rows(
        settings,
        [
            ("sgd", 128, 0.02, True),
            ("ensemble", 128, 0.02, True),
            ("dpsgd", 200, 0.3, True),
        ],
    )
    successful = collect_by_key(study.filter("status = 'OK'"), "method", "epochs")
    assert all(
        successful[method, 6].wall_time_s > successful[method, 3].wall_time_s
        for method in ("sgd", "dpsgd")
    )
    comparison = runs.method_comparison(spark, output).select(
        "epochs", "dpsgd_accuracy", "ensemble_accuracy"
    )
    assert_rows(
        comparison,
        [
            (n, report["dpsgd", n].accuracy, report["ensemble", n].accuracy)
            for n in (3, 6)
        ],
    )
    assert runs.interpolate_1d(spark, output, epochs=(4,)).count() == 2


def test_ensemble_sweep_records_training_time_per_run(spark, small, output):
    grid = {
        "teachers": (20,),
        "teacher_epochs": (5, 200),
        "student_epochs": 5,
        "targets": (1.0,),
    }
    jobs.teacher_student_sweep(spark, small, output=output, **grid)
    records = read_json_records(f"{output}/private/metrics")
    times = {
        (record["dataset"], record["teacher_epochs"]): record["wall_time_s"]
        for record in records
    }
    assert len(set(times.values())) == 6 and all(
        times[name, 200] > times[name, 5] > 0 for name in DATASETS
    )


def assert_reports_match_outcomes(spark, folder, outcomes):
    """Assert that a sweep's logs, metrics and summaries match its result rows."""
    successful = [row for row in outcomes if row.status == "OK"]
    epoch_logs = run_files.parse_logs(run_files.read_files(spark, f"{folder}/logs"))
    log_stats = (
        epoch_logs.groupBy("file_path")
        .agg(F.count("loss"), F.max("accuracy"))
        .drop("file_path")
    )
    assert_rows(
        log_stats, [(row.epochs, round(row.best_accuracy, 4)) for row in successful]
    )
    recorded_accuracies = [
        record["final_accuracy"] for record in read_json_records(f"{folder}/metrics")
    ]
    assert sorted(recorded_accuracies) == sorted(
        row.final_accuracy for row in successful
    )
    summary = run_files.parse_summaries(
        run_files.read_files(spark, f"{folder}/summaries")
    )
    assert_rows(
        summary.select("dataset", "epochs", "final_accuracy"),
        [(r.dataset, r.epochs, r.final_accuracy) for r in outcomes],
    )


def test_sgd_sweep(spark, with_broken_datasets, output):
    outcomes = collect_by_key(
        jobs.sgd_sweep(spark, with_broken_datasets, output=output, epochs=(3, 10)),
        "dataset",
        "epochs",
    )
    assert outcomes["untested", 3][2:] == (8, 0, "FAIL", None, None)
    assert outcomes["untrained", 3][2:] == (0, 4, "FAIL", None, None)
    assert (
        outcomes["glyphs", 10].best_accuracy
        >= outcomes["glyphs", 10].final_accuracy
        > 0.9
    )
    assert_rows(
        jobs.sgd_sweep(spark, with_broken_datasets, datasets=("glyphs",), epochs=(3,)),
        [outcomes["glyphs", 3]],
    )
    assert_reports_match_outcomes(spark, f"{output}/sgd_linear", outcomes.values())


def test_dpsgd_sweep(spark, with_broken_datasets, output):
    settings = {
        "epochs": (2, 5),
        "targets": (0.01, 1.0, 8.0),
        "sample_rate": 0.4,
        "seed": SEED,
    }
    outcomes = collect_by_key(
        jobs.dpsgd_sweep(spark, with_broken_datasets, output=output, **settings),
        "dataset",
        "epochs",
        "target_eps",
    )
    assert len(outcomes) == 18
    for (dataset, epochs, target), row in outcomes.items():
        if dataset != "glyphs" or target == 0.01:
            assert row[5:] == ("FAIL", *[None] * 6)
            continue
        assert (row.status, row.sample_rate, row.n_steps) == ("OK", 0.4, 3 * epochs)
        assert row.achieved_eps == pytest.approx(
            brute.sampled_gaussian_epsilon(0.4, row.n_steps, row.noise_multiplier)
        )
        assert 0.99 * target < row.achieved_eps <= target
    assert outcomes["glyphs", 5, 8].final_accuracy > 0.9
    assert_reports_match_outcomes(spark, f"{output}/dpsgd_linear", outcomes.values())


def test_private_batch_tuning_uses_the_given_sizes_and_times_each_run(
    spark, with_broken_datasets, pictures, output
):
    settings = {"batch_sizes": (64, 5000), "epochs": 2, "step_size": 0.05, "seed": SEED}
    results = collect_by_key(
        jobs.private_batch_tuning(
            spark, with_broken_datasets, output=output, **settings
        ),
        "batch_size",
    )
    num_train = len(usable_ids(pictures, "train")["glyphs"])
    assert results[64][:5] == (
        "glyphs",
        64,
        num_train,
        64 / num_train,
        2 * math.ceil(num_train / 64),
    )
    assert results[5000][:5] == ("glyphs", 5000, num_train, 1.0, 2)
    for row in results.values():
        expected_eps = brute.sampled_gaussian_epsilon(
            row.sample_rate, row.n_steps, row.noise_multiplier
        )
        assert (
            3.99 < row.achieved_eps == pytest.approx(expected_eps)
            and row.achieved_eps <= 4
        )
    assert (
        results[64].test_loss < results[5000].test_loss < math.log(10)
        and results[64].test_accuracy > 0.8
    )
    records = {
        record["batch_size"]: record
        for record in read_json_records(f"{output}/dpsgd_linear/metrics")
    }
    assert {record["lr"] for record in records.values()} == {0.05}
    assert records[64]["wall_time_s"] > 2 * records[5000]["wall_time_s"] > 0


def test_private_batch_tuning_isolates_failed_batch_size(
    spark, tiny, output, monkeypatch
):
    original_follow = sweeps.follow
    failure_expr = "if(batch_size = 100, raise_error('broken on purpose'), true)"
    monkeypatch.setattr(
        sweeps, "follow", lambda *args: original_follow(*args).filter(failure_expr)
    )
    settings = {"datasets": ("glyphs",), "batch_sizes": (50, 100), "epochs": 1}
    results = jobs.private_batch_tuning(spark, tiny, output=output, **settings)
    assert_rows(
        results.selectExpr("batch_size", "test_loss IS NULL"),
        [(50, False), (100, True)],
    )
    (error_status,) = load_statuses(spark, output) - {"OK"}
    assert "broken on purpose" in error_status


def test_training_sweep_runs_selected_methods_and_models(spark, tiny, output):
    with pytest.raises(ValueError):
        jobs.training_sweep(spark, tiny, output=output, models=("linear", "cnn"))
    settings = {
        "datasets": ("glyphs",),
        "models": ("mlp",),
        "epochs": (2,),
        "targets": (8.0,),
    }
    outcomes = jobs.training_sweep(spark, tiny, output=output, **settings).select(
        "method", "target_eps", "status"
    )
    assert_rows(outcomes, [("sgd", None, "OK"), ("dpsgd", 8, "OK")])
    assert {folder.name for folder in Path(output).iterdir()} == {
        "sgd_mlp",
        "dpsgd_mlp",
    }


def test_trains_same_architecture_with_sgd_and_dpsgd(spark, small, output):
    curves = collect_by_key(
        jobs.private_and_plain_training(spark, small, output=output, seed=SEED),
        "dataset",
        "method",
        "epoch",
    )
    assert len(curves) == 3 * 45
    for dataset in DATASETS:
        epsilon_spent = [
            curves[dataset, "dpsgd", epoch].epsilon_spent for epoch in range(1, 26)
        ]
        assert np.diff(epsilon_spent).min() > 0 and 3.99 < epsilon_spent[-1] <= 4
        assert curves[dataset, "sgd", 20].epsilon_spent is None
        assert (
            curves[dataset, "sgd", 20].accuracy > 0.8
            and curves[dataset, "dpsgd", 25].accuracy > 0.4
        )
    models = store.read_published(spark, f"{output}/models")
    assert {tuple(row.layers[1:]) for row in models.select("layers").collect()} == {
        (128, 10)
    }
    rescored = scoring.evaluate(
        as_examples(usable(read_images(spark, small), "test")),
        models,
        ["dataset", "method", "epoch"],
    )
    final_keys = [
        (dataset, *method_epoch)
        for dataset in DATASETS
        for method_epoch in (("sgd", 20), ("dpsgd", 25))
    ]
    assert_rows(
        rescored.drop("scored", "loss"),
        [(*key, curves[key].accuracy) for key in final_keys],
    )

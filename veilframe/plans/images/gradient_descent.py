"""Image classifiers trained directly on the training images, with and without differential privacy.

``model`` is ``linear``, or ``mlp`` for a network with one hidden layer of 128 ReLU units. Set ``store`` to
the output folder of ``image_store_load`` to read images from that store.

Gradients are aggregated across the cluster, which costs one Spark job per step, so the batch size defaults to half the
dataset. DP-SGD samples batches at the rate that gives the same expected size. Explicit batch and step sizes are used
unchanged; DP-SGD's step size defaults to :func:`veilframe.learning.sweeps.suggested_step_size`. Each run records both
values, plus ``wall_time_s``, its share of the training time through its final step.
"""

import itertools
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.accounting.renyi import DELTA
from veilframe.functions.literals import explode_grid
from veilframe.learning import sweeps
from veilframe.learning.blocks import MODEL_COLUMNS
from veilframe.learning.private_descent import DPSGDConfig
from veilframe.learning.sgd import BATCHES_PER_EPOCH, TrainingConfig
from veilframe.operators.voting import CLASSES
from veilframe.plans.images.preparation import read_images
from veilframe.runtime import checkpoint, run_concurrently, resolve_output_folder
from veilframe.sources import run_reports
from veilframe.sources.store import encode_partition_value, publish
from veilframe.validation import require_choice, require_positive

HIDDEN_UNITS = {"linear": 0, "mlp": 128}
STEP_SIZE = 0.1
SAMPLE_RATE = 1 / BATCHES_PER_EPOCH

_REPORT_ONLY_COLUMNS = (
    "reason",
    "batch_size",
    "lr",
    "wall_time_s",
    "delta",
    "final_loss",
)


def _get_hidden_units(model: str) -> int:
    require_choice("model", model, HIDDEN_UNITS)
    return HIDDEN_UNITS[model]


def _batch_size_as_list(batch_size: int | None) -> list[int]:
    return [] if batch_size is None else [batch_size]


def _train_learning_curves(
    planned_runs: DataFrame,
    train_fn: Callable[[DataFrame], DataFrame],
    *isolation_keys: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the learning curves of the runs ``train_fn`` completes, and ``planned_runs`` with any failure ``reason``.

    Runs with the same ``isolation_keys`` values fail as a group.
    """
    trainable_groups = (
        planned_runs.filter("trainable").select(*isolation_keys).distinct()
    )
    curves, failures = sweeps.run_with_failure_isolation(
        trainable_groups,
        lambda run_filter: checkpoint(train_fn(planned_runs.filter(run_filter))),
    )
    untrainable_reason = F.when(
        ~F.col("trainable"), "needs training and test images of one size"
    )
    runs_with_reason = planned_runs.join(
        failures, list(isolation_keys), "left"
    ).withColumn("reason", F.coalesce("reason", untrainable_reason))
    return reduce(DataFrame.union, curves), runs_with_reason


def _build_run_outcomes(
    planned_runs: DataFrame, curves: DataFrame, run_keys: list[str], *metric_exprs: str
) -> DataFrame:
    """Return one row per planned run, marking untrained runs and runs with a non-finite loss as failed."""
    metric_exprs += (
        "max_by(accuracy, epoch) AS final_accuracy",
        "max(accuracy) AS best_accuracy",
    )
    metric_exprs += ("max_by(loss, epoch) AS final_loss",)
    run_metrics = curves.groupBy(*run_keys).agg(
        F.expr(
            f"if(max(loss) < double('infinity'), struct({', '.join(metric_exprs)}), NULL) AS figures"
        ),
        F.max("step_size").alias("lr"),
        F.max("seconds").alias("wall_time_s"),
    )
    reason_sql = "CASE WHEN lr IS NULL THEN 'no noise meets the target' WHEN figures IS NULL THEN 'the loss diverged' END"
    return checkpoint(
        planned_runs.join(run_metrics, run_keys, "left").selectExpr(
            *dict.fromkeys([*run_keys, "batch_size", "train_images", "test_images"]),
            *["if(figures IS NULL, 'FAIL', 'OK') AS status", "figures.*"],
            *[f"coalesce(reason, {reason_sql}) AS reason", "lr", "wall_time_s"],
        )
    )


def _write_run_reports(
    outcomes: DataFrame,
    curves: DataFrame,
    method: str,
    model: str,
    output: str,
    delta: float = DELTA,
) -> None:
    """Write a log per trained run, a metrics record per successful run, and a summary line per planned run."""
    budget_suffix = (
        [F.concat(F.lit("eps"), "target_eps", F.lit("_b"), "batch_size")]
        if method == "dpsgd"
        else []
    )
    logs = curves.withColumn(
        "run",
        F.concat_ws(
            "_",
            encode_partition_value("dataset"),
            F.concat(F.lit("e"), "epochs"),
            *budget_suffix,
        ),
    )
    runs = outcomes.withColumns({"model": F.lit(model), "method": F.lit(method)})
    folder = f"{output}/{method}_{model}"
    run_concurrently(
        outcomes.sparkSession,
        lambda: run_reports.publish_logs(logs, f"{folder}/logs", delta),
        lambda: run_reports.append_outcomes(runs, folder),
    )


def sgd_sweep(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    model: str = "linear",
    epochs: tuple[int, ...] = (10, 50, 100),
    batch_size: int | None = None,
    step_size: float = STEP_SIZE,
) -> DataFrame:
    """Measure the non-private baseline accuracy for each dataset and epoch count.

    Writes logs, metrics and summaries under ``sgd_<model>``. Shorter runs are prefixes of the longest run, so each
    dataset is trained once. If a dataset fails, the reason is recorded and the remaining datasets continue.
    """
    require_positive(epochs=min(epochs))
    sgd_config = TrainingConfig(
        _get_hidden_units(model), batch_size=batch_size, step_size=step_size
    )
    images = read_images(spark, tables, datasets, store)

    def train(dataset_stats: DataFrame) -> DataFrame:
        return (
            sweeps.follow(
                images,
                sweeps.train_non_private(
                    images, dataset_stats, max(epochs), sgd_config
                ),
                ["dataset"],
            )
            .withColumn("epochs", explode_grid(epochs))
            .filter("epoch <= epochs")
            .withColumns(
                {
                    "epsilon": F.lit(None).cast("double"),
                    "step_size": F.lit(float(step_size)),
                }
            )
        )

    curves, dataset_stats = _train_learning_curves(
        sweeps.describe_datasets(images), train, "dataset"
    )
    effective_batch_size = F.coalesce(
        F.lit(batch_size), F.ceil(F.col("train_images") / BATCHES_PER_EPOCH)
    )
    planned_runs = dataset_stats.select(
        "*",
        explode_grid(epochs).alias("epochs"),
        effective_batch_size.alias("batch_size"),
    )
    outcomes = _build_run_outcomes(planned_runs, curves, ["dataset", "epochs"])
    _write_run_reports(
        outcomes, curves, "sgd", model, resolve_output_folder(spark, output)
    )
    return outcomes.drop(*_REPORT_ONLY_COLUMNS)


def _train_private_runs(
    images: DataFrame,
    planned_runs: DataFrame,
    train_fn: Callable[[DataFrame], DataFrame],
    delta: float,
    *isolation_keys: str,
) -> tuple[DataFrame, DataFrame]:
    """Train ``planned_runs`` with ``train_fn`` and return their outcomes and learning curves."""

    def train_and_evaluate(selected_runs: DataFrame) -> DataFrame:
        return sweeps.with_epsilon(
            sweeps.follow(images, train_fn(selected_runs), sweeps.PRIVATE_RUN_KEYS),
            delta,
        )

    curves, runs_with_reason = _train_learning_curves(
        planned_runs, train_and_evaluate, *isolation_keys
    )
    outcomes = _build_run_outcomes(
        runs_with_reason,
        curves,
        sweeps.PRIVATE_SETTING_KEYS,
        "max(sample_rate) AS sample_rate",
        "epochs * max(steps_per_epoch) AS n_steps",
        "max(noise_multiplier) AS noise_multiplier",
        "max(epsilon) AS achieved_eps",
    )
    return outcomes.withColumn("delta", F.lit(delta)), curves


def dpsgd_sweep(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    model: str = "linear",
    epochs: tuple[int, ...] = (10, 50, 100),
    targets: tuple[float, ...] = (1.0, 4.0, 8.0),
    batch_size: int | None = None,
    sample_rate: float = SAMPLE_RATE,
    step_size: float | None = None,
    clip_norm: float = 1.0,
    delta: float = DELTA,
    seed: str | None = None,
) -> DataFrame:
    """Measure DP-SGD accuracy over a grid of datasets, epoch counts and privacy budgets.

    Writes logs, metrics and summaries under ``dpsgd_<model>``. Each run consumes a separate privacy budget. The
    expected batch size is ``batch_size`` if set, otherwise ``sample_rate`` times the number of training images. If a
    run fails, the reason is recorded and the remaining runs continue.
    """
    dpsgd_config = DPSGDConfig(
        CLASSES, _get_hidden_units(model), sample_rate, clip_norm
    )
    images = read_images(spark, tables, datasets, store)
    planned_runs = sweeps.plan_private_runs(
        sweeps.describe_datasets(images),
        epochs,
        targets,
        dpsgd_config,
        _batch_size_as_list(batch_size),
    )
    train = partial(
        sweeps.train_private,
        images,
        descent=dpsgd_config,
        step_size=step_size,
        delta=delta,
        seed=seed,
    )
    outcomes, curves = _train_private_runs(
        images, planned_runs, train, delta, "dataset"
    )
    _write_run_reports(
        outcomes, curves, "dpsgd", model, resolve_output_folder(spark, output), delta
    )
    return outcomes.drop(*_REPORT_ONLY_COLUMNS).withColumn(
        "n_steps", F.col("n_steps").cast("int")
    )


def private_batch_tuning(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    model: str = "linear",
    batch_sizes: tuple[int, ...] = (128, 512, 2048),
    step_size: float = 0.01,
    epochs: int = 10,
    clip_norm: float = 1.0,
    epsilon: float = 4.0,
    delta: float = DELTA,
    seed: str | None = None,
) -> DataFrame:
    """Compare DP-SGD accuracy and training time across batch sizes at a fixed privacy budget.

    Smaller batches need less noise per step but many more steps. To reflect this in the timings, runs are trained
    separately and share only the cached images. Writes logs, metrics and summaries under ``dpsgd_<model>``. If a run
    fails, its metrics are null, the reason is recorded in the summary, and the remaining runs continue.
    """
    if not batch_sizes:
        raise ValueError("name at least one batch size")
    dpsgd_config = DPSGDConfig(CLASSES, _get_hidden_units(model), clip_norm=clip_norm)
    images = read_images(spark, tables, datasets, store)
    planned_runs = sweeps.plan_private_runs(
        sweeps.describe_datasets(images), [epochs], [epsilon], dpsgd_config, batch_sizes
    )

    def train(selected_runs: DataFrame) -> DataFrame:
        return sweeps.train_private(
            images, selected_runs, dpsgd_config, step_size, delta, seed, together=False
        )

    outcomes, curves = _train_private_runs(
        images, planned_runs, train, delta, "dataset", "batch_size"
    )
    _write_run_reports(
        outcomes, curves, "dpsgd", model, resolve_output_folder(spark, output), delta
    )
    return outcomes.filter("train_images > 0 AND test_images > 0").selectExpr(
        *[
            "dataset",
            "batch_size",
            "train_images",
            "sample_rate",
            "n_steps",
            "noise_multiplier",
            "achieved_eps",
        ],
        *["final_loss AS test_loss", "final_accuracy AS test_accuracy"],
    )


def training_sweep(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    methods: tuple[str, ...] = ("sgd", "dpsgd"),
    models: tuple[str, ...] = ("linear",),
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    epochs: tuple[int, ...] = (10, 50, 100),
    targets: tuple[float, ...] = (1.0, 4.0, 8.0),
    batch_size: int | None = None,
    step_size: float = STEP_SIZE,
    sample_rate: float = SAMPLE_RATE,
    private_step_size: float | None = None,
    seed: str | None = None,
) -> DataFrame:
    """Run a sweep for each combination of method and model, and return the union of their outcomes."""
    sweep_by_method = {
        "sgd": partial(sgd_sweep, step_size=step_size),
        "dpsgd": partial(
            dpsgd_sweep,
            targets=targets,
            sample_rate=sample_rate,
            step_size=private_step_size,
            seed=seed,
        ),
    }
    combinations = list(itertools.product(methods, models))
    for method, model in combinations:
        require_choice("method", method, sweep_by_method)
        require_choice("model", model, HIDDEN_UNITS)
    common_kwargs = {
        "output": resolve_output_folder(spark, output),
        "store": store,
        "datasets": datasets,
        "epochs": epochs,
    }
    outcomes = []
    for method, model in combinations:
        sweep_outcomes = sweep_by_method[method](
            spark, tables, model=model, batch_size=batch_size, **common_kwargs
        )
        outcomes.append(
            sweep_outcomes.select(
                F.lit(method).alias("method"), F.lit(model).alias("model"), "*"
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), outcomes
    )


def private_and_plain_training(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    model: str = "mlp",
    plain_epochs: int = 20,
    private_epochs: int = 25,
    epsilon: float = 4.0,
    batch_size: int | None = None,
    step_size: float = STEP_SIZE,
    sample_rate: float = SAMPLE_RATE,
    private_step_size: float | None = None,
    clip_norm: float = 1.0,
    delta: float = DELTA,
    seed: str | None = None,
) -> DataFrame:
    """Train the same architecture with SGD and DP-SGD, and return both learning curves for comparison.

    Writes both final models for each dataset to ``models``, identified by ``method``.
    """
    sgd_config = TrainingConfig(
        _get_hidden_units(model), batch_size=batch_size, step_size=step_size
    )
    dpsgd_config = DPSGDConfig(CLASSES, sgd_config.hidden, sample_rate, clip_norm)
    images = read_images(spark, tables, datasets, store)
    dataset_stats = sweeps.describe_datasets(images)
    planned_runs = sweeps.plan_private_runs(
        dataset_stats,
        [private_epochs],
        [epsilon],
        dpsgd_config,
        _batch_size_as_list(batch_size),
    )
    sgd_models, dpsgd_models = run_concurrently(
        spark,
        lambda: sweeps.train_non_private(
            images, dataset_stats, plain_epochs, sgd_config
        ),
        lambda: sweeps.train_private(
            images, planned_runs, dpsgd_config, private_step_size, delta, seed
        ),
    )
    models = sgd_models.withColumns(
        {"method": F.lit("sgd"), "epochs": F.lit(plain_epochs)}
    ).unionByName(
        dpsgd_models.withColumn("method", F.lit("dpsgd")), allowMissingColumns=True
    )
    final_models = models.filter("epoch = epochs").select(
        "dataset", "method", "epoch", *MODEL_COLUMNS
    )
    publish(
        final_models.hint("rebalance"), f"{resolve_output_folder(spark, output)}/models"
    )
    return (
        sweeps.follow(images, models, ["dataset", "method", *sweeps.ACCOUNTING_COLUMNS])
        .transform(sweeps.with_epsilon, delta)
        .join(dataset_stats.select("dataset", "train_images"), "dataset")
        .selectExpr(
            "dataset",
            "method",
            "epoch",
            "train_images",
            "accuracy",
            "epsilon AS epsilon_spent",
        )
    )

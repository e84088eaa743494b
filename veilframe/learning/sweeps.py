"""Hyperparameter sweeps of private and non-private SGD on image datasets, with per-epoch evaluation.

Test images are only used to evaluate completed epochs, never for training. Dataset sizes and channel statistics are
treated as public.
"""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.accounting import sampled_gaussian
from veilframe.functions.literals import to_ddl, explode_grid, number_sql
from veilframe.learning import scoring
from veilframe.learning.blocks import as_examples
from veilframe.learning.private_descent import DPSGDConfig, train_dp_sgd
from veilframe.learning.sgd import TrainingConfig, fit_across_tasks
from veilframe.operators import images as image_ops
from veilframe.runtime import broadcast_if_small, checkpoint, create_local_table
from veilframe.validation import require_positive

PRIVATE_SETTING_KEYS = ["dataset", "epochs", "target_eps", "batch_size"]
ACCOUNTING_COLUMNS = ["sample_rate", "steps_per_epoch", "noise_multiplier"]
PRIVATE_RUN_KEYS = [*PRIVATE_SETTING_KEYS, *ACCOUNTING_COLUMNS, "step_size"]

# Target value of step_size * steps for linear models and neural networks, unless noise requires a smaller step size.
LINEAR_TRAVEL, NETWORK_TRAVEL = 30.0, 20.0
# The suggested step size limits the noise accumulated in each weight over a run to about this much.
NOISE_DRIFT = 0.2

_log = logging.getLogger(__name__)


def run_with_failure_isolation[T](
    parts: DataFrame, run_fn: Callable[[Column], T]
) -> tuple[list[T], DataFrame]:
    """Run all ``parts`` of a grid in one shared pass, retrying each part separately if that fails.

    ``run_fn`` takes a filter on the columns of ``parts`` and must materialize its result before returning. Returns the
    results and a DataFrame of failed parts with their ``reason``. If every part fails, the original error is re-raised.
    """
    results, failures = [], []
    try:
        results.append(run_fn(F.lit(True)))
    except Exception:
        _log.exception("the shared pass failed; trying each part on its own")
        for part in parts.toLocalIterator():
            try:
                results.append(
                    run_fn(
                        reduce(
                            and_, (F.col(name) == part[name] for name in parts.columns)
                        )
                    )
                )
            except Exception as error:
                _log.exception("%s failed", part)
                failures.append(
                    (*part, " ".join(f"{type(error).__name__}: {error}".split())[:500])
                )
        if not results:
            raise
    return results, create_local_table(
        parts.sparkSession, failures, f"{to_ddl(parts, parts.columns)}, reason string"
    )


def suggested_step_size(descent: DPSGDConfig) -> Column:
    """Derive a step size for a DP-SGD run from its public settings.

    The step size is inversely proportional to the step count, and capped to limit accumulated noise on small datasets.
    """
    steps = F.expr("epochs * steps_per_epoch")
    batch_size = F.expr("examples * sample_rate")
    noise_std = (
        F.col("noise_multiplier")
        * descent.clip_norm
        / batch_size
        * F.sqrt(steps)
        / (1 - descent.momentum)
    )
    return F.least(
        (NETWORK_TRAVEL if descent.hidden else LINEAR_TRAVEL) / steps,
        NOISE_DRIFT / noise_std,
    )


def describe_datasets(images: DataFrame) -> DataFrame:
    """Build a per-dataset lookup table of :func:`image_ops.count_usable_images` and standardization parameters."""
    scaling = image_ops.standardization_params(images.filter("split = 'train'"))
    return broadcast_if_small(
        image_ops.count_usable_images(images).join(scaling, "dataset", "left")
    )


def train_non_private(
    images: DataFrame, datasets: DataFrame, epochs: int, recipe: TrainingConfig
) -> DataFrame:
    """Train one model per trainable dataset and return a snapshot for each ``epoch``."""
    examples = as_examples(image_ops.usable(images, "train"))
    scaling = datasets.filter("trainable").select("dataset", "centre", "gain")
    return fit_across_tasks(
        examples, ["dataset"], scaling, range(1, epochs + 1), recipe
    )


def plan_private_runs(
    datasets: DataFrame,
    epochs: Sequence[int],
    targets: Sequence[float],
    descent: DPSGDConfig,
    batch_sizes: Sequence[int],
) -> DataFrame:
    """Return one row per combination of ``PRIVATE_SETTING_KEYS``, with its ``sample_rate`` and ``steps_per_epoch``.

    Both are derived from the batch size. If ``batch_sizes`` is empty, the expected batch size is derived from
    ``descent.sample_rate`` instead.
    """
    require_positive(
        epochs=min(epochs),
        target=min(targets),
        batch_size=min(batch_sizes, default=None),
    )
    runs = datasets.withColumn("epochs", explode_grid(epochs)).withColumn(
        "target_eps", explode_grid(map(float, targets))
    )
    if batch_sizes:
        return runs.withColumn("batch_size", explode_grid(batch_sizes)).selectExpr(
            "*",
            "least(1, try_divide(batch_size, train_images)) AS sample_rate",
            "(train_images + batch_size - 1) div batch_size AS steps_per_epoch",
        )
    return runs.selectExpr(
        "*",
        f"bigint(round(train_images * {number_sql(descent.sample_rate)})) AS batch_size",
        f"double({number_sql(descent.sample_rate)}) AS sample_rate",
        f"{descent.steps_per_epoch}L AS steps_per_epoch",
    )


def train_private(
    images: DataFrame,
    planned: DataFrame,
    descent: DPSGDConfig,
    step_size: float | None,
    delta: float,
    seed: str | None,
    *,
    together: bool = True,
) -> DataFrame:
    """Train one model per trainable run from :func:`plan_private_runs` and return a snapshot for each ``epoch``.

    Runs are skipped if no noise multiplier meets their target epsilon. An explicit ``step_size`` is used unchanged;
    otherwise each run uses its :func:`suggested_step_size`.
    """
    require_positive(step_size=step_size)
    noise = sampled_gaussian.min_noise_multiplier(
        "sample_rate", F.expr("epochs * steps_per_epoch"), "target_eps", delta
    )
    runs = (
        planned.filter("trainable")
        .withColumns({"examples": F.col("train_images"), "noise_multiplier": noise})
        .withColumn(
            "step_size",
            F.lit(float(step_size)) if step_size else suggested_step_size(descent),
        )
        .select(*PRIVATE_RUN_KEYS, "examples", "width", "centre", "gain")
    )
    examples = as_examples(image_ops.usable(images, "train"))
    feasible_runs = checkpoint(runs).dropna(subset=ACCOUNTING_COLUMNS)
    return train_dp_sgd(
        examples, feasible_runs, PRIVATE_RUN_KEYS, descent, seed, together=together
    )


def follow(images: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the test ``accuracy``, test ``loss`` and cumulative training ``seconds`` for each run and ``epoch``."""
    examples = as_examples(image_ops.usable(images, "test"))
    return scoring.evaluate(examples, models, [*keys, "epoch", "seconds"]).drop(
        "scored"
    )


def with_epsilon(curves: DataFrame, delta: float) -> DataFrame:
    """Add the cumulative ``epsilon`` spent after each ``epoch``, computed from the run's ``ACCOUNTING_COLUMNS``."""
    epsilon = sampled_gaussian.epsilon_spent(
        "sample_rate", F.expr("epoch * steps_per_epoch"), "noise_multiplier", delta
    )
    return curves.withColumn("epsilon", epsilon)

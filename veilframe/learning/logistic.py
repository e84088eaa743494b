"""Logistic regression on a few columns, with optional differential privacy, using one Spark aggregation per step.

A model this small needs neither a shuffle of the examples nor Python UDFs. The examples have an ``example_id``, a
``label`` of 0 or 1, and one column per feature. The first weight is the bias.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import array_sql, to_ddl, number_sql
from veilframe.functions.noise import resolve_seed
from veilframe.learning.private_descent import DPSGDConfig, PrivateRun
from veilframe.runtime import cached, create_local_table

# Gradients are summed in fixed point at this scale, so the result does not depend on row order.
_FIXED_POINT_SCALE = 2.0**36


def score_sql(features: Sequence[str]) -> str:
    """Build SQL for the log-odds of label 1, using the ``weights`` array column."""
    return (
        f"({' + '.join(f'weights[{i}] * {x}' for i, x in enumerate(['1', *features]))})"
    )


def loss_derivative_sql(features: Sequence[str]) -> str:
    """Build SQL for the loss derivative with respect to an example's score. Multiply by its inputs for the gradient."""
    return f"(1 / (1 + exp(-{score_sql(features)})) - label)"


def _explode_by_model(
    examples: DataFrame, **arrays: Sequence[Sequence[float]]
) -> DataFrame:
    """Return one row per example and ``model`` index, with that model's entry from each of the ``arrays``."""
    structs = (
        f"struct({i}, {', '.join(map(array_sql, values))})"
        for i, values in enumerate(zip(*arrays.values()))
    )
    return examples.selectExpr(
        "*", f"inline(array({', '.join(structs)})) AS (model, {', '.join(arrays)})"
    )


def _gradient_sums(
    examples: DataFrame, features: Sequence[str], runs: Sequence[PrivateRun], step: int
) -> np.ndarray:
    clip_norm = runs[0].clip_norm
    inputs = ["1", *features]
    derivative = loss_derivative_sql(features)
    if clip_norm is not None:
        clip_bound = f"{number_sql(clip_norm)} / sqrt({' + '.join(f'{x} * {x}' for x in inputs)})"
        derivative = f"greatest(least({derivative}, {clip_bound}), -{clip_bound})"
    sums_sql = ", ".join(
        f"sum(rint(slope * {x} * {number_sql(_FIXED_POINT_SCALE)}))" for x in inputs
    )
    totals_df = (
        _explode_by_model(
            examples,
            weights=[run.weights for run in runs],
            draw=[run.draw(step) for run in runs],
        )
        .filter(PrivateRun.takes.format("draw[0]", "draw[1]"))
        .selectExpr("model", *features, f"{derivative} AS slope")
        .groupBy("model")
        .agg(F.expr(f"array({sums_sql})"))
    )
    gradients = np.zeros((len(runs), len(inputs)))
    for model_index, total in totals_df.collect():
        gradients[model_index] = total
    return gradients / _FIXED_POINT_SCALE


def fit(
    examples: DataFrame,
    features: Sequence[str],
    param_grid: DataFrame,
    descent: DPSGDConfig,
    seed: str | None = None,
) -> DataFrame:
    """Train one model per row of ``param_grid``, a small table with ``epochs``, ``step_size`` and ``noise_multiplier``.

    Returns the grid's columns with the number of ``examples`` and, for each ``epoch``, the ``weights`` and their mean
    training ``loss`` and ``accuracy``. The result is empty if there are no examples.
    """
    schema = f"model int, {to_ddl(param_grid, param_grid.columns)}, examples bigint, epoch int, weights array<double>"
    columns, seed = [*param_grid.columns, "examples", "epoch", "weights"], resolve_seed(
        seed
    )
    with cached(examples):
        metadata = {"dataset": "", "width": len(features), "examples": examples.count()}
        runs = [
            PrivateRun(row | metadata, descent, seed)
            for row in param_grid.toArrow().to_pylist()
            if metadata["examples"]
        ]
        for step in range(1, max((run.steps for run in runs), default=0) + 1):
            active_runs = [run for run in runs if step <= run.steps]
            for run, gradient in zip(
                active_runs, _gradient_sums(examples, features, active_runs, step)
            ):
                run.advance(step, gradient)
    snapshots = [snapshot for run in runs for snapshot in run.snapshots]
    models_df = create_local_table(
        param_grid.sparkSession,
        [(i, *map(snapshot.get, columns)) for i, snapshot in enumerate(snapshots)],
        schema,
    )
    weights = [snapshot["weights"] for snapshot in snapshots] or [
        np.zeros(len(features) + 1)
    ]
    metrics_df = (
        _explode_by_model(examples, weights=weights)
        .selectExpr("model", "label", f"{score_sql(features)} AS score")
        .groupBy("model")
        .agg(
            F.expr(
                "avg(greatest(score, 0) + log1p(exp(-abs(score))) - label * score) AS loss"
            ),
            F.expr("avg(int((score > 0) = (label = 1))) AS accuracy"),
        )
    )
    return models_df.join(metrics_df, "model").drop("model")

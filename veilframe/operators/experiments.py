"""Analysis of training runs: latest results, learning curves, parameter grids and the privacy-utility trade-off."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.operators.ranking import exact_median
from veilframe.runtime import checkpoint

NEAR_RANDOM_ACCURACY = 0.2


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: str | Column, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping ``columns`` from the row with the highest ``order_by``; ties must be duplicates.

    Uses an aggregate rather than a window, so that many versions of one key are reduced before the shuffle.
    """
    return df.groupBy(*keys).agg(
        *[F.max_by(column, order_by).alias(column) for column in columns]
    )


def learning_curves(entries: DataFrame, run_col: str) -> DataFrame:
    """Convert parsed log entries to one row per run and epoch with the running best, final and best accuracy.

    If an epoch was repeated after a restart, its last entry is used. All windows share one shuffle, and window
    partitions are bounded in size because each run's entries come from a single file.
    """
    epoch_window = Window.partitionBy(run_col).orderBy("epoch", "entry")
    full_run_window = epoch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        entries.withColumn("_next_epoch", F.lead("epoch").over(epoch_window))
        .filter("coalesce(epoch != _next_epoch, epoch IS NOT NULL)")
        .select(
            run_col,
            "epoch",
            "loss",
            "accuracy",
            "epsilon",
            F.max("accuracy").over(epoch_window).alias("best_so_far"),
            F.last("accuracy").over(full_run_window).alias("final_accuracy"),
            F.max("accuracy").over(full_run_window).alias("best_accuracy"),
            F.last(F.equal_null("epoch", "planned_epochs"))
            .over(full_run_window)
            .alias("finished"),
        )
    )


def parameter_domains(runs: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Collect each parameter's distinct values as ``points`` per study and dataset, and per study (null dataset)."""
    values = runs.unpivot(
        ["study_id", "dataset"], list(parameters), "parameter", "value"
    ).dropna(subset="value")
    grouping_sets = [["study_id", "dataset", "parameter"], ["study_id", "parameter"]]
    return (
        values.withColumn("value", F.col("value").cast("double"))
        .distinct()
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sort_array(F.collect_set("value")).alias("points"))
        .selectExpr("*", "array_min(points) AS low", "array_max(points) AS high")
    )


def compare_methods(runs: DataFrame) -> DataFrame:
    """Compare each DP-SGD configuration with ensembles at the same privacy budget and the non-private baseline."""
    baseline_keys = ["study_id", "dataset", "epochs"]
    budget_keys = [*baseline_keys, "target_eps"]

    def get_latest_results(
        method: str, keys: Sequence[str], *extra_cols: str
    ) -> DataFrame:
        evaluated_runs = runs.filter(F.col("method") == method).dropna(
            subset=[*keys, "best_accuracy"]
        )
        latest_runs = get_latest_records(
            evaluated_runs, keys, "run_id", ["best_accuracy", *extra_cols]
        )
        return latest_runs.withColumnRenamed("best_accuracy", f"{method}_accuracy")

    return (
        get_latest_results("dpsgd", budget_keys)
        .join(
            get_latest_results("ensemble", [*budget_keys, "nb_teachers"], "train_rows"),
            budget_keys,
            "left",
        )
        .join(get_latest_results("sgd", baseline_keys), baseline_keys, "left")
        .select(
            *budget_keys,
            "nb_teachers",
            "dpsgd_accuracy",
            "ensemble_accuracy",
            "sgd_accuracy",
            F.expr("100 * (dpsgd_accuracy - ensemble_accuracy) AS gap_points"),
            (F.col("ensemble_accuracy") <= NEAR_RANDOM_ACCURACY).alias("near_random"),
            F.expr(
                "bigint(round(try_divide(train_rows::decimal(19, 0), nb_teachers))) AS examples_per_teacher"
            ),
        )
    )


def privacy_costs(runs: DataFrame) -> DataFrame:
    """Compute the accuracy points lost against each study's non-private baseline, per dataset, method and budget.

    Each study contributes its best private run that stayed within the privacy budget.
    """
    evaluated_runs = runs.dropna(subset="best_accuracy")
    keys = ["dataset", "method", "target_eps"]
    baselines = (
        evaluated_runs.filter("method = 'sgd'")
        .groupBy("study_id", "dataset")
        .agg(F.max("best_accuracy").alias("baseline"))
    )
    costs = checkpoint(
        evaluated_runs.filter("method != 'sgd' AND achieved_eps <= target_eps")
        .groupBy("study_id", *keys)
        .agg(F.max("best_accuracy").alias("accuracy"))
        .join(baselines, ["study_id", "dataset"])
        .selectExpr(*keys, "accuracy", "100 * (baseline - accuracy) AS cost")
    )
    means = costs.groupBy(*keys).agg(
        F.count("*").alias("studies"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.avg("cost").alias("mean_cost_points"),
    )
    return means.join(
        exact_median(costs, keys, "cost").withColumnRenamed(
            "median", "median_cost_points"
        ),
        keys,
    )

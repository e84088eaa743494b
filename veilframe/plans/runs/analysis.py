"""Analysis of the privacy-accuracy trade-off across stored training runs."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.operators import experiments
from veilframe.operators.interpolation import interpolate
from veilframe.sources.tables import read_table

_ESTIMATED_METRICS = {"best_accuracy": "accuracy", "achieved_eps": "epsilon"}


def _read_successful_runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "run_results").filter("status = 'OK'")


def _get_latest_grid_points(
    runs: DataFrame, series_keys: list[str], axes: list[str]
) -> DataFrame:
    """Return the latest measurement for each series and grid point."""
    valid_runs = runs.dropna(subset=[*axes, "best_accuracy"])
    return experiments.get_latest_records(
        valid_runs, [*series_keys, *axes], "run_id", list(_ESTIMATED_METRICS)
    ).withColumnsRenamed(_ESTIMATED_METRICS)


def method_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the accuracy of DP-SGD, ensembles and the non-private baseline per study and privacy budget.

    Includes the number of examples per teacher to help diagnose ensembles with chance-level accuracy.
    """
    return experiments.compare_methods(_read_successful_runs(spark, tables))


def privacy_cost_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean accuracy loss, in points, per private method and budget across all studies.

    Runs that exceeded their privacy budget are excluded.
    """
    return experiments.privacy_costs(_read_successful_runs(spark, tables))


def grid_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Report which epochs, ensemble sizes and budgets a study has results for.

    Interpolated results are only reliable within these ranges.
    """
    return experiments.parameter_domains(
        _read_successful_runs(spark, tables), ["epochs", "nb_teachers", "target_eps"]
    )


def interpolate_1d(
    spark: SparkSession, tables: str, *, epochs: tuple[int, ...] = (5, 30, 50, 75, 120)
) -> DataFrame:
    """Interpolate SGD and DP-SGD results at the given epoch counts.

    All series in a study share one axis so that their estimates are comparable.
    """
    series_keys = ["study_id", "dataset", "method", "target_eps"]
    grid = _get_latest_grid_points(
        _read_successful_runs(spark, tables).filter("method IN ('sgd', 'dpsgd')"),
        series_keys,
        ["epochs"],
    )
    return interpolate(
        grid,
        series_keys,
        {"epochs": epochs},
        list(_ESTIMATED_METRICS.values()),
        axes_per=["study_id"],
    )


def interpolate_2d(
    spark: SparkSession,
    tables: str,
    *,
    teachers: tuple[int, ...] = (25, 75, 100, 250),
    epochs: tuple[int, ...] = (60, 125, 200),
) -> DataFrame:
    """Interpolate results at the given ensemble sizes and epoch counts from the four surrounding grid points.

    Useful for deciding whether a configuration is worth training.
    """
    series_keys = ["study_id", "dataset", "target_eps"]
    runs = _read_successful_runs(spark, tables).filter(
        "method = 'ensemble' AND target_eps IS NOT NULL"
    )
    grid = _get_latest_grid_points(
        runs.withColumnRenamed("nb_teachers", "teachers"),
        series_keys,
        ["teachers", "epochs"],
    )
    return interpolate(
        grid,
        series_keys,
        {"teachers": teachers, "epochs": epochs},
        list(_ESTIMATED_METRICS.values()),
    )

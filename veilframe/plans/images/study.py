"""End-to-end study of the privacy-accuracy trade-off: SGD versus DP-SGD and teacher ensembles at matched budgets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators.experiments import get_latest_records
from veilframe.plans.images.ensemble_sweep import teacher_student_sweep
from veilframe.plans.images.gradient_descent import dpsgd_sweep, sgd_sweep
from veilframe.plans.runs.records import load_study
from veilframe.runtime import run_concurrently, resolve_output_folder


def _drop_none_values(**settings: object) -> dict:
    return {name: value for name, value in settings.items() if value is not None}


def method_study_run(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    epochs: tuple[int, ...] = (50, 100),
    teachers: tuple[int, ...] = (50, 100, 200),
    targets: tuple[float, ...] = (1.0, 4.0, 8.0),
    batch_size: int | None = None,
    step_size: float | None = None,
    private_batch_size: int | None = None,
    private_step_size: float | None = None,
    study_id: int = 0,
    seed: str | None = None,
) -> DataFrame:
    """Run the SGD, DP-SGD and teacher-student sweeps, and report the accuracy drop from SGD in percentage points.

    If set, ``batch_size`` and ``step_size`` apply to all three sweeps; otherwise each uses its own defaults. DP-SGD
    performs best with large batch and step sizes, so ``private_batch_size`` and ``private_step_size`` can override them
    for that sweep.

    Each sweep writes its summaries and metrics, including failed runs, to the study folder, ``output``. These are
    loaded into its ``run_results`` table, which the comparison and interpolation jobs can read. The report is built
    only from that table and contains the latest successful run for each configuration.
    """
    study_folder = resolve_output_folder(spark, output)
    input_kwargs = {"store": store, "datasets": datasets}
    privacy_kwargs = {"targets": targets, "seed": seed}
    sgd_kwargs = _drop_none_values(
        output=study_folder, epochs=epochs, batch_size=batch_size, step_size=step_size
    )
    dpsgd_kwargs = sgd_kwargs | _drop_none_values(
        batch_size=private_batch_size, step_size=private_step_size
    )
    ensemble_kwargs = {
        "output": f"{study_folder}/ensemble",
        "teachers": teachers,
        "teacher_epochs": epochs,
    }
    ensemble_kwargs |= _drop_none_values(
        teacher_batch_size=batch_size, teacher_step_size=step_size
    )
    run_concurrently(
        spark,
        lambda: sgd_sweep(spark, tables, **input_kwargs, **sgd_kwargs),
        lambda: dpsgd_sweep(
            spark, tables, **input_kwargs, **privacy_kwargs, **dpsgd_kwargs
        ),
        lambda: teacher_student_sweep(
            spark, tables, **input_kwargs, **privacy_kwargs, **ensemble_kwargs
        ),
    )

    config_keys = ["dataset", "method", "epochs", "nb_teachers", "target_eps"]
    successful_runs = (
        load_study(spark, study_folder, study_id)
        .filter("status = 'OK'")
        .withColumnRenamed("best_accuracy", "accuracy")
    )
    latest_runs = get_latest_records(
        successful_runs,
        config_keys,
        "run_id",
        ["train_rows", "achieved_eps", "accuracy"],
    )
    baselines = latest_runs.filter("method = 'sgd'").selectExpr(
        "dataset", "epochs", "accuracy AS baseline"
    )
    accuracy_drop = F.expr("100 * (baseline - accuracy) AS cost_points")
    return latest_runs.join(baselines, ["dataset", "epochs"], "left").select(
        *latest_runs.columns, accuracy_drop
    )

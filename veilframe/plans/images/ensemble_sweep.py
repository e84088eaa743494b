"""Grid search over teacher ensembles, with vote noise calibrated and a student trained for each privacy budget."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilframe.accounting import calibration, labellings
from veilframe.accounting.renyi import DELTA
from veilframe.functions.literals import explode_grid
from veilframe.learning import transfer
from veilframe.learning.sgd import TrainingConfig
from veilframe.learning.sweeps import run_with_failure_isolation
from veilframe.learning.teachers import EnsembleConfig, ensure_teachers
from veilframe.operators import voting
from veilframe.operators.images import count_usable_images
from veilframe.plans.images.ensembles import teacher_folder
from veilframe.plans.images.preparation import MAX_QUERIES, read_images
from veilframe.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    resolve_output_folder,
    spread,
)
from veilframe.sources.run_reports import append_outcomes, publish_curves
from veilframe.sources.store import publish
from veilframe.validation import require_delta, require_positive

CONFIGURATION_KEYS = ["dataset", "nb_teachers", "teacher_epochs"]
# Sigma is derived from the private votes, so students are keyed by the smallest target epsilon it meets instead.
_STUDENT_KEYS = [*CONFIGURATION_KEYS, "budget"]

_REASON_SQL = """CASE
    WHEN shard_images = 0 THEN 'fewer training images than teachers'
    WHEN queries = 0 THEN 'no queries'
    WHEN NOT trainable THEN 'images of mixed sizes'
    WHEN reason IS NOT NULL THEN reason
    WHEN sigma IS NULL THEN 'no noise meets the target'
END"""


def _build_configurations(
    image_counts: DataFrame,
    teachers: tuple[int, ...],
    epochs: tuple[int, ...],
    queries: int,
) -> DataFrame:
    return (
        image_counts.withColumn("nb_teachers", explode_grid(teachers))
        .withColumn("teacher_epochs", explode_grid(epochs))
        .withColumn("shard_images", F.expr("train_images div nb_teachers"))
        .withColumn("queries", F.expr(f"least({queries:d}, test_images div 2)"))
    )


def _calibrate_noise(
    votes: DataFrame, targets: tuple[float, ...], delta: float
) -> tuple[DataFrame, DataFrame]:
    """Return each configuration's epsilon-by-sigma curve, and the ``sigma`` and student ``budget`` for each target."""
    vote_blocks = labellings.build_vote_blocks(votes, CONFIGURATION_KEYS)
    curves = checkpoint(
        labellings.epsilon_by_sigma(vote_blocks, CONFIGURATION_KEYS, delta=delta)
    )
    calibrated = calibration.calibrate(
        vote_blocks, CONFIGURATION_KEYS, targets, delta, tail_only=True, curve=curves
    )
    budget = (
        F.min("target_eps")
        .over(Window.partitionBy(*CONFIGURATION_KEYS, "sigma"))
        .alias("budget")
    )
    return curves, calibrated.select(
        *CONFIGURATION_KEYS, "target_eps", "sigma", "achieved_eps", budget
    )


def teacher_student_sweep(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    teachers: tuple[int, ...] = (50, 100, 200),
    teacher_epochs: tuple[int, ...] = (50, 100, 150),
    student_epochs: int = 100,
    teacher_batch_size: int = 128,
    teacher_step_size: float = TrainingConfig.step_size,
    student_batch_size: int = TrainingConfig.batch_size,
    student_step_size: float = transfer.STUDENT_STEP_SIZE,
    queries: int = MAX_QUERIES,
    targets: tuple[float, ...] = (1.0, 4.0, 8.0),
    delta: float = DELTA,
    hidden: int = 0,
    seed: str | None = None,
) -> DataFrame:
    """Train a grid of ensembles and their students, with vote noise calibrated to each privacy budget.

    All configurations run as groups within the same Spark jobs. On failure, each dataset and ensemble size is retried
    separately. An untrainable configuration or an unreachable target epsilon produces one ``FAIL`` row, with the
    reason recorded in the summary. Each student consumes a separate privacy budget, so release only one of them.

    Writes ``private/teachers`` (reused on restart), ``private/curves`` (sigma to epsilon, as JSON) and
    ``releasable/students``, and appends the outcomes to ``private/summaries`` and ``private/metrics``. A run's
    ``wall_time_s`` is the sum of the training times of its teachers and its student.
    """
    require_positive(
        target=min(targets), queries=queries, student_epochs=student_epochs
    )
    require_delta(delta)
    images, output = read_images(spark, tables, datasets, store), resolve_output_folder(
        spark, output
    )
    teacher_config = TrainingConfig(
        hidden, batch_size=teacher_batch_size, step_size=teacher_step_size
    )
    ensemble_config = EnsembleConfig(teachers, teacher_epochs, teacher_config)
    student_config = transfer.make_student_config(
        hidden, student_batch_size, student_step_size
    )
    planned_configs = _build_configurations(
        broadcast_if_small(count_usable_images(images)),
        teachers,
        teacher_epochs,
        queries,
    )
    trainable_configs = planned_configs.filter(
        "trainable AND shard_images > 0 AND queries > 0"
    )

    def run_configurations(
        config_filter: Column,
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        selected_images = images.join(
            trainable_configs.filter(config_filter), "dataset", "left_semi"
        )
        ensembles, public_images = run_concurrently(
            spark,
            lambda: ensure_teachers(
                selected_images, teacher_folder(output), ensemble_config, config_filter
            ),
            lambda: transfer.split_public_images(selected_images, queries),
        )
        ensembles = ensembles.withColumnRenamed("epoch", "teacher_epochs")
        votes = checkpoint(
            transfer.ensemble_votes(public_images, ensembles, CONFIGURATION_KEYS)
        )
        curves, calibrated = _calibrate_noise(votes, targets, delta)
        votes_with_sigma = spread(
            votes.join(
                calibrated.select(*_STUDENT_KEYS, "sigma").dropna().distinct(),
                CONFIGURATION_KEYS,
            ),
            "image_id",
        )
        labels = checkpoint(
            voting.with_noisy_label(
                votes_with_sigma, [*CONFIGURATION_KEYS, "image_id"], seed
            )
        )
        students = transfer.fit_students(
            public_images, labels, _STUDENT_KEYS, student_epochs, student_config
        )
        scores = transfer.score_students(
            public_images, students, [*_STUDENT_KEYS, "seconds"]
        )
        teacher_times = ensembles.groupBy(*CONFIGURATION_KEYS).agg(
            F.sum("seconds").alias("teacher_seconds")
        )
        results = calibrated.join(scores, _STUDENT_KEYS, "left").join(
            teacher_times, CONFIGURATION_KEYS
        )
        wall_time = F.expr("coalesce(teacher_seconds, 0) + coalesce(seconds, 0)")
        return (
            curves,
            students.drop("seconds"),
            checkpoint(results.withColumn("wall_time_s", wall_time)),
        )

    run_outputs, failures = run_with_failure_isolation(
        trainable_configs.select("dataset", "nb_teachers").distinct(),
        run_configurations,
    )
    curves, students, results = (
        reduce(DataFrame.union, dfs) for dfs in zip(*run_outputs)
    )
    outcomes = checkpoint(
        planned_configs.join(results, CONFIGURATION_KEYS, "left")
        .join(failures, ["dataset", "nb_teachers"], "left")
        .withColumns(
            {
                "status": F.expr("if(accuracy IS NULL, 'FAIL', 'OK')"),
                "reason": F.expr(_REASON_SQL),
            }
        )
    )
    output_columns = [
        *CONFIGURATION_KEYS,
        "target_eps",
        "shard_images",
        "queries",
        "status",
        "sigma",
        "achieved_eps",
        "accuracy",
    ]
    settings = {
        "method": "ensemble",
        "batch_size": teacher_batch_size,
        "lr": teacher_step_size,
        "delta": delta,
    }
    settings |= {
        "student_batch_size": student_batch_size,
        "student_lr": student_step_size,
    }
    literal_columns = [F.lit(value).alias(name) for name, value in settings.items()]
    records = outcomes.select(
        *output_columns, "train_images", "reason", "wall_time_s", *literal_columns
    )
    run_concurrently(
        spark,
        lambda: publish_curves(curves, f"{output}/private/curves", CONFIGURATION_KEYS),
        lambda: publish(students, f"{output}/releasable/students"),
        lambda: append_outcomes(records, f"{output}/private"),
    )
    return outcomes.select(*output_columns)

"""Train teachers on private images, label public images by noisy vote aggregation, and train students on the labels.

In every job, ``hidden`` is the width of the classifiers' hidden layer, or 0 for linear models. With
``stable_shards``, images are assigned to teachers by a hash of their id rather than by their position. Set ``store`` to
the output folder of ``image_store_load`` to read images only from that store. Set ``teachers_from`` to the output
folder of :func:`train_teachers` to query its ensembles of size ``teachers`` instead of the ``teacher_models`` table.
"""

import itertools
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.accounting.renyi import DELTA
from veilframe.learning import scoring, transfer
from veilframe.learning.blocks import as_examples
from veilframe.learning.sgd import TrainingConfig
from veilframe.learning.teachers import TEACHER_KEYS, EnsembleConfig, ensure_teachers
from veilframe.operators.images import usable
from veilframe.plans.images.prediction import read_teachers
from veilframe.plans.images.preparation import (
    MAX_QUERIES,
    image_store_load,
    read_images,
)
from veilframe.runtime import (
    checkpoint,
    run_concurrently,
    create_local_table,
    resolve_output_folder,
)
from veilframe.sources import model_store
from veilframe.sources.store import read_published
from veilframe.validation import require_delta, require_positive

_STUDENT_METRICS = [
    "queries",
    "eval_images",
    "label_accuracy",
    "student_accuracy",
    "epsilon_worst_case",
    "epsilon",
]


def teacher_folder(output: str) -> str:
    """Return the path of the teacher models within an output folder."""
    return f"{output}/private/teachers"


def _evaluate_teachers(images: DataFrame, teachers: DataFrame) -> DataFrame:
    return scoring.evaluate(as_examples(usable(images, "test")), teachers, TEACHER_KEYS)


def _train_missing_teachers(
    images: DataFrame, output: str, ensemble_config: EnsembleConfig
) -> DataFrame:
    """Train any missing teachers and write the manifest that downstream jobs use to find ensembles in ``output``."""
    teacher_models = ensure_teachers(images, teacher_folder(output), ensemble_config)
    model_store.save_manifest(teacher_models, teacher_folder(output))
    return teacher_models


def _load_teacher_models(
    spark: SparkSession,
    tables: str,
    folder: str | None,
    ensemble_size: int,
    datasets: tuple[str, ...],
) -> DataFrame:
    if folder:
        return model_store.load_ensembles(
            spark, teacher_folder(folder), ensemble_size, datasets
        )
    return read_teachers(spark, tables)


def train_teachers(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    teachers: int = 50,
    epochs: int = 10,
    batch_size: int = TrainingConfig.batch_size,
    step_size: float = TrainingConfig.step_size,
    hidden: int = 0,
    stable_shards: bool = False,
) -> DataFrame:
    """Train one teacher per shard of each dataset, save the models, and evaluate the saved copies.

    Adds to ``private/teachers``. A dataset with fewer training images than teachers produces no rows.
    """
    images = read_images(spark, tables, datasets, store)
    output = resolve_output_folder(spark, output)
    teacher_config = TrainingConfig(hidden, batch_size=batch_size, step_size=step_size)
    teacher_models = _train_missing_teachers(
        images,
        output,
        EnsembleConfig([teachers], [epochs], teacher_config, stable_shards),
    )
    return teacher_models.join(
        _evaluate_teachers(images, teacher_models), TEACHER_KEYS, "left"
    ).selectExpr(
        "dataset",
        "teacher_no",
        "examples AS train_images",
        "first_id AS first_image_id",
        "last_id AS last_image_id",
        "coalesce(scored, 0) AS test_images",
        "accuracy AS test_accuracy",
    )


def resume_teachers(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    teachers: int = 50,
    epochs: int = 10,
    batch_size: int = TrainingConfig.batch_size,
    step_size: float = TrainingConfig.step_size,
    hidden: int = 0,
    stable_shards: bool = False,
) -> DataFrame:
    """Resume interrupted ensemble training in ``output`` and report which teachers were trained or reused.

    The result is the same as if training had never been interrupted.
    """
    images = read_images(spark, tables, datasets, store)
    output = resolve_output_folder(spark, output)
    teacher_config = TrainingConfig(hidden, batch_size=batch_size, step_size=step_size)
    teacher_models = _train_missing_teachers(
        images,
        output,
        EnsembleConfig([teachers], [epochs], teacher_config, stable_shards),
    )
    return teacher_models.join(
        _evaluate_teachers(images, teacher_models), TEACHER_KEYS, "left"
    ).selectExpr(
        "dataset",
        "teacher_no",
        "if(reused, 'kept', 'trained') AS action",
        "examples AS train_images",
        "saved_models",
        "accuracy AS test_accuracy",
    )


def teacher_tuning_grid(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    teachers: int = 50,
    epochs: int = 10,
    batch_sizes: tuple[int, ...] = (64, 128),
    step_sizes: tuple[float, ...] = (0.01, 0.05),
) -> DataFrame:
    """Run a grid search over batch and step sizes, reporting the linear teachers' mean test loss and accuracy.

    Each pair's ensembles are saved under ``batch_<size>_step_<size>``, so the best can be passed as ``teachers_from``.
    """
    images, output = read_images(spark, tables, datasets, store), resolve_output_folder(
        spark, output
    )

    def train_with_config(config: TrainingConfig) -> DataFrame:
        folder = f"{output}/batch_{config.batch_size}_step_{config.step_size}"
        teacher_models = _train_missing_teachers(
            images, folder, EnsembleConfig([teachers], [epochs], config)
        )
        return teacher_models.withColumns(
            {
                "batch_size": F.lit(config.batch_size),
                "lr": F.lit(float(config.step_size)),
            }
        )

    grid = [
        TrainingConfig(batch_size=b, step_size=s)
        for b, s in dict.fromkeys(itertools.product(batch_sizes, step_sizes))
    ]
    trained_models = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(train_with_config, config) for config in grid)
        ),
    )
    group_keys = ["dataset", "batch_size", "lr", "examples"]
    return (
        scoring.evaluate(
            as_examples(usable(images, "test")),
            trained_models,
            [*group_keys, "teacher_no"],
        )
        .groupBy(*group_keys)
        .agg(
            F.expr(f"{epochs:d} * ((examples - 1) div batch_size + 1) AS n_steps"),
            F.avg("loss").alias("test_loss"),
            F.avg("accuracy").alias("test_accuracy"),
        )
        .withColumnRenamed("examples", "shard_images")
    )


def student_labels(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    teachers_from: str | None = None,
    teachers: int = 50,
    queries: int = MAX_QUERIES,
    sigma: float = 10.0,
    seed: str | None = None,
) -> DataFrame:
    """Label the public images by noisy aggregation of the saved teachers' votes.

    Writes the teachers' labels, the raw votes and the label accuracy under ``private``, and the noisy labels
    under ``releasable``.
    """
    teacher_models = _load_teacher_models(
        spark, tables, teachers_from, teachers, datasets
    )
    public_images = transfer.split_public_images(
        read_images(spark, tables, datasets, store), queries
    )
    labelled_queries = transfer.label_queries(
        public_images, teacher_models, sigma, resolve_output_folder(spark, output), seed
    )
    return labelled_queries.select(
        "dataset", "image_id", "votes", "true_label", "noisy_label"
    )


def train_student(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    teachers_from: str | None = None,
    teachers: int = 50,
    queries: int = MAX_QUERIES,
    sigma: float = 10.0,
    delta: float = DELTA,
    epochs: int = 10,
    batch_size: int = TrainingConfig.batch_size,
    step_size: float = transfer.STUDENT_STEP_SIZE,
    hidden: int = 0,
    seed: str | None = None,
) -> DataFrame:
    """Distil the saved teachers into a releasable student model and report its accuracy and epsilon.

    Does not read training images. Rejects an ensemble with a missing or unreadable teacher. Writes the labelling
    output, the student models and a JSON metrics record per dataset.
    """
    student_config = transfer.make_student_config(hidden, batch_size, step_size)
    teacher_models = _load_teacher_models(
        spark, tables, teachers_from, teachers, datasets
    )
    public_images = transfer.split_public_images(
        read_images(spark, tables, datasets, store), queries
    )
    transfer_kwargs = {
        "sigma": sigma,
        "delta": delta,
        "epochs": epochs,
        "recipe": student_config,
        "seed": seed,
    }
    metrics = transfer.run_knowledge_transfer(
        public_images,
        teacher_models,
        resolve_output_folder(spark, output),
        **transfer_kwargs,
    )
    return metrics.select("dataset", *_STUDENT_METRICS)


def teacher_student_run(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    store: str | None = None,
    datasets: tuple[str, ...] = (),
    teachers: int = 10,
    teacher_epochs: int = 10,
    student_epochs: int = 10,
    batch_size: int = TrainingConfig.batch_size,
    teacher_step_size: float = TrainingConfig.step_size,
    student_step_size: float = transfer.STUDENT_STEP_SIZE,
    queries: int = MAX_QUERIES,
    sigma: float = 10.0,
    delta: float = DELTA,
    hidden: int = 0,
    stable_shards: bool = False,
    seed: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from private images to a releasable student, and report the privacy cost.

    Writes the teacher models, the labelling output, the student models and a JSON metrics record per dataset.
    """
    require_positive(sigma=sigma)
    require_delta(delta)
    images, output = read_images(spark, tables, datasets, store), resolve_output_folder(
        spark, output
    )
    teacher_config = TrainingConfig(
        hidden, batch_size=batch_size, step_size=teacher_step_size
    )
    ensemble_config = EnsembleConfig(
        [teachers], [teacher_epochs], teacher_config, stable_shards
    )
    student_config = transfer.make_student_config(hidden, batch_size, student_step_size)
    ensemble, public_images = run_concurrently(
        spark,
        lambda: _train_missing_teachers(images, output, ensemble_config),
        lambda: transfer.split_public_images(images, queries),
    )
    transfer_kwargs = {
        "sigma": sigma,
        "delta": delta,
        "epochs": student_epochs,
        "recipe": student_config,
        "seed": seed,
    }
    shard_sizes = ensemble.groupBy("dataset").agg(
        F.max("examples").alias("shard_images")
    )
    metrics = transfer.run_knowledge_transfer(
        public_images, ensemble, output, **transfer_kwargs
    )
    return metrics.join(shard_sizes, "dataset").select(
        "dataset", "shard_images", *_STUDENT_METRICS
    )


def stored_ensemble_student(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    datasets: tuple[str, ...] = (),
    teachers: int = 50,
    epochs: int = 10,
    batch_size: int = 64,
    step_size: float = 0.01,
    queries: int = MAX_QUERIES,
    sigma: float = 10.0,
    seed: str | None = None,
) -> DataFrame:
    """Run image ingestion, teacher training and student training as three jobs that share data only through storage.

    This mirrors how the steps are split between teams, since the last needs no access to private images. The jobs write
    under ``store``, ``teachers`` and ``student``, and the result is read back from their output.
    """
    output = resolve_output_folder(spark, output)
    store, teacher_output, student_output = (
        f"{output}/{step}" for step in ("store", "teachers", "student")
    )
    common_kwargs = {
        "store": store,
        "teachers": teachers,
        "epochs": epochs,
        "batch_size": batch_size,
        "step_size": step_size,
    }
    image_store_load(spark, tables, output=store)
    teacher_metrics = train_teachers(
        spark, tables, output=teacher_output, datasets=datasets, **common_kwargs
    )
    shard_sizes = checkpoint(
        teacher_metrics.groupBy("dataset").agg(
            F.max("train_images").alias("shard_images")
        )
    )

    metrics_ddl = "queries bigint, eval_images bigint, label_accuracy double, student_accuracy double"
    metrics = create_local_table(
        spark, [], f"dataset string, nb_teachers int, {metrics_ddl}"
    )
    if not shard_sizes.isEmpty():
        student_kwargs = {
            "teachers_from": teacher_output,
            "queries": queries,
            "sigma": sigma,
            "seed": seed,
        }
        train_student(
            spark, tables, output=student_output, **student_kwargs, **common_kwargs
        )
        metrics = read_published(
            spark, f"{student_output}/private/metrics", metrics.schema, "json"
        )
    return metrics.join(shard_sizes, "dataset").selectExpr(
        "dataset",
        "nb_teachers AS teachers_loaded",
        "shard_images",
        *metrics.columns[2:],
    )

"""Private knowledge transfer (PATE, Papernot et al. 2018): train a student on the noisy votes of a teacher ensemble.

The teachers, their labels and the clean votes are private. Only the noisy labels and the student may be released,
so outputs are written separately under ``private`` and ``releasable``.
"""

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.accounting import labellings, smoothing, worst_case
from veilframe.learning import scoring
from veilframe.learning.blocks import as_examples
from veilframe.learning.sgd import TrainingConfig, fit_classifiers
from veilframe.operators import images as image_ops
from veilframe.operators import voting
from veilframe.runtime import broadcast_if_small, checkpoint, run_concurrently
from veilframe.sources.store import encode_partition_value, publish
from veilframe.validation import require_delta, require_positive

STUDENT_STEP_SIZE = 0.003


class PublicImages(NamedTuple):
    """Public images available to the student: queries for the teachers to label and a held-out evaluation set.

    Each row also includes the sizes of both sets for its dataset, as ``queries`` and ``eval_images``.
    """

    queries: DataFrame
    held_out: DataFrame


def split_public_images(images: DataFrame, max_queries: int) -> PublicImages:
    """Split usable test images into query and held-out sets. Only ids are ranked, to avoid shuffling held-out images."""
    test_images = image_ops.usable(images, "test")
    query_cutoffs = broadcast_if_small(
        image_ops.split_queries(test_images, max_queries)
        .filter("position = queries - 1")
        .selectExpr("dataset", "image_id AS last_query", "queries", "eval_images")
    )
    joined = test_images.join(query_cutoffs, "dataset")
    return PublicImages(
        checkpoint(joined.filter("image_id <= last_query")),
        joined.filter("image_id > last_query"),
    )


def make_student_config(
    hidden: int, batch_size: int, step_size: float
) -> TrainingConfig:
    """Build the student's training config. Weight decay, like a small step size, limits overfitting to noisy labels."""
    # Networks need less weight decay because it shrinks both layers and the effects multiply.
    return TrainingConfig(
        hidden,
        batch_size=batch_size,
        step_size=step_size,
        weight_decay=0.05 if hidden else 0.3,
    )


def teacher_labels(
    public: PublicImages, teachers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each teacher's ``vote`` for every query image in its dataset."""
    predictions = scoring.predict(as_examples(public.queries), teachers, keys)
    return predictions.withColumnsRenamed(
        {"example_id": "image_id", "predicted": "vote"}
    )


def ensemble_votes(
    public: PublicImages, teachers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the ``votes`` of each ensemble, identified by ``keys``, for every query image in its dataset."""
    votes = scoring.count_votes(
        as_examples(public.queries), teachers, keys, voting.CLASSES
    )
    return votes.withColumnRenamed("example_id", "image_id")


def _label_accuracy(labelled: DataFrame) -> DataFrame:
    keys = ["dataset", "sigma", "queries", "eval_images"]
    return voting.accuracy(labelled, keys, F.expr("noisy_label = true_label"))


def label_queries(
    public: PublicImages,
    teachers: DataFrame,
    sigma: float,
    output: str,
    seed: str | None,
) -> DataFrame:
    """Label the queries by noisy vote aggregation and return their ``votes``, ``true_label`` and ``noisy_label``.

    Writes ``private/teacher_labels``, ``private/clean_votes`` and ``releasable/noisy_labels``, each partitioned by
    dataset and sigma, as well as ``private/label_accuracy``.
    """
    require_positive(sigma=sigma)
    query_keys = ["dataset", "image_id"]

    def write_table(df: DataFrame, table: str) -> DataFrame:
        output_df = df.withColumns(
            {
                "dataset_folder": encode_partition_value("dataset"),
                "sigma": F.lit(float(sigma)),
            }
        )
        return publish(
            output_df, f"{output}/{table}", partition_by=["dataset_folder", "sigma"]
        )

    teacher_votes = write_table(
        teacher_labels(public, teachers, ["dataset", "teacher_no"]),
        "private/teacher_labels",
    )
    labelled = checkpoint(
        voting.tally(teacher_votes, [*query_keys, "sigma"])
        .transform(voting.with_noisy_label, query_keys, seed)
        .join(
            public.queries.selectExpr(
                "image_id", "label AS true_label", "queries", "eval_images"
            ),
            "image_id",
        )
    )
    run_concurrently(
        labelled.sparkSession,
        lambda: write_table(
            labelled.select(*query_keys, "votes"), "private/clean_votes"
        ),
        lambda: write_table(
            labelled.select(*query_keys, "noisy_label"), "releasable/noisy_labels"
        ),
        lambda: publish(_label_accuracy(labelled), f"{output}/private/label_accuracy"),
    )
    return labelled


def fit_students(
    public: PublicImages,
    labels: DataFrame,
    keys: Sequence[str],
    epochs: int,
    recipe: TrainingConfig,
) -> DataFrame:
    """Fit one student per ``keys`` group on the query images and their ``noisy_label``.

    Students use neither true labels nor private training images; even the standardization parameters come from the
    queries. A student may be released together with its ``keys``, so those must not depend on the private votes.
    """
    labels = labels.select(*keys, "image_id", F.col("noisy_label").alias("label"))
    examples = as_examples(
        labels.join(public.queries.select("image_id", "pixels"), "image_id")
    )
    return fit_classifiers(
        examples,
        keys,
        broadcast_if_small(image_ops.standardization_params(public.queries)),
        [epochs],
        recipe,
    )


def score_students(
    public: PublicImages, students: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each student's ``accuracy`` on the held-out images."""
    return scoring.evaluate(as_examples(public.held_out), students, keys).select(
        *keys, "accuracy"
    )


def run_knowledge_transfer(
    public: PublicImages,
    teachers: DataFrame,
    output: str,
    *,
    sigma: float,
    delta: float,
    epochs: int,
    recipe: TrainingConfig,
    seed: str | None = None,
) -> DataFrame:
    """Label the queries, train and evaluate one student per dataset, and compute the privacy cost.

    Writes the outputs of :func:`label_queries`, ``releasable/students`` and ``private/metrics`` (one JSON record per
    dataset), and returns the metrics. ``epsilon`` is the data-dependent privacy cost of the votes, including the cost
    of releasing epsilon itself.
    """
    require_delta(delta)
    start_time = time.monotonic()
    labelled = label_queries(public, teachers, sigma, output, seed)

    def train_and_evaluate() -> DataFrame:
        students = fit_students(public, labelled, ["dataset"], epochs, recipe).drop(
            "seconds"
        )
        return score_students(
            public, publish(students, f"{output}/releasable/students"), ["dataset"]
        )

    def compute_privacy_cost() -> DataFrame:
        blocks = labellings.build_vote_blocks(labelled, ["dataset"])
        return checkpoint(
            smoothing.smooth_epsilon(blocks, ["dataset", "teachers"], delta)
        )

    student_scores, privacy_costs = run_concurrently(
        labelled.sparkSession, train_and_evaluate, compute_privacy_cost
    )
    metrics = (
        _label_accuracy(labelled)
        .withColumnRenamed("accuracy", "label_accuracy")
        .transform(worst_case.with_epsilon, delta=delta, name="epsilon_worst_case")
        .drop("best_order")
        .join(
            student_scores.withColumnRenamed("accuracy", "student_accuracy"), "dataset"
        )
        .join(privacy_costs, "dataset")
        .select(
            "dataset",
            F.col("teachers").alias("nb_teachers"),
            F.col("sigma").alias("noise_scale"),
            F.lit(delta).alias("delta"),
            "queries",
            "eval_images",
            "label_accuracy",
            "student_accuracy",
            "epsilon_worst_case",
            "epsilon",
            F.col("best_order").alias("optimal_order"),
            F.lit(True).alias("smooth_sensitivity"),
            F.lit(recipe.batch_size).alias("batch_size"),
            F.lit(recipe.step_size).alias("lr"),
            F.lit(time.monotonic() - start_time).alias("wall_time_s"),
        )
    )
    return publish(metrics, f"{output}/private/metrics", file_format="json")

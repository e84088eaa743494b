"""Teacher vote aggregation, query labelling with and without noise, and label accuracy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.accounting import worst_case
from veilframe.accounting.renyi import DELTA
from veilframe.functions.literals import explode_grid
from veilframe.functions.scores import argmax, valid_argmax
from veilframe.operators import voting
from veilframe.operators.images import has_valid_label
from veilframe.sources.tables import read_table
from veilframe.validation import require_positive

QUERY_KEYS = ["ensemble_id", "image_id"]


def read_saved_votes(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Read ``query_id`` and the given columns from ``saved_votes``, deduplicated to one row per query."""
    return (
        read_table(spark, tables, "saved_votes").select("query_id", *columns).distinct()
    )


def _read_votes_by_query(spark: SparkSession, tables: str) -> DataFrame:
    predictions = read_table(spark, tables, "teacher_predictions")
    return voting.build_vote_bitmaps(
        predictions.withColumn("vote", valid_argmax("probs", voting.CLASSES)),
        QUERY_KEYS,
    )


def _read_true_labels(spark: SparkSession, tables: str) -> DataFrame:
    return (
        read_table(spark, tables, "labelled_images")
        .filter(has_valid_label())
        .select("image_id", "label")
    )


def argmax_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most likely class and its confidence for each teacher prediction.

    Both are null if the probability vector is truncated or contains a null or NaN.
    """
    return (
        read_table(spark, tables, "teacher_predictions")
        .withColumn("label", valid_argmax("probs", voting.CLASSES))
        .selectExpr(
            *QUERY_KEYS,
            "teacher_no",
            "label",
            "double(get(probs, label)) AS confidence",
        )
        .distinct()
    )


def vote_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count teacher votes per class for each ensemble and image.

    The counts are private. They are the input to noisy aggregation and privacy accounting.
    """
    return voting.tally_votes(_read_votes_by_query(spark, tables), QUERY_KEYS)


def plurality_vote(spark: SparkSession, tables: str) -> DataFrame:
    """Return each query's plurality class, with its margin and vote share.

    No noise is added, so these are the ensemble's best-case labels and must not be released.
    """
    return voting.plurality(vote_histogram(spark, tables), QUERY_KEYS)


def noisy_max(
    spark: SparkSession, tables: str, *, seed: str | None = None
) -> DataFrame:
    """Generate a releasable label for each saved query by adding Gaussian noise to its vote counts.

    Queries with a large margin almost always keep their plurality class; those with a small margin may flip.
    """
    queries = read_saved_votes(spark, tables, "labelling_id", "sigma", "votes")
    return voting.with_noisy_label(queries, ["query_id"], seed).drop("sigma", "votes")


def teacher_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each teacher's accuracy on the images that have a ground-truth label.

    Low accuracy indicates that the shards are too small, meaning the ensemble has too many teachers.
    """
    votes_with_labels = _read_votes_by_query(spark, tables).join(
        _read_true_labels(spark, tables), "image_id", "left"
    )
    return voting.accuracy_by_teacher(votes_with_labels, ["ensemble_id"], "label")


def label_noise_tradeoff(
    spark: SparkSession,
    tables: str,
    *,
    sigmas: tuple[float, ...] = (6.7, 57.0, 200.0),
    delta: float = DELTA,
    seed: str | None = None,
) -> DataFrame:
    """Relabel each ensemble's queries at several noise levels and report accuracy and worst-case epsilon for each.

    Large ensembles tolerate much more noise than small ones before label accuracy degrades.
    """
    require_positive(sigma=min(sigmas))
    return (
        vote_histogram(spark, tables)
        .filter("teachers > 0")
        .join(_read_true_labels(spark, tables), "image_id")
        .withColumn("sigma", explode_grid(map(float, sigmas)))
        .transform(voting.with_noisy_label, QUERY_KEYS, seed)
        .groupBy("ensemble_id", "sigma")
        .agg(
            F.count("*").alias("queries"),
            F.avg((argmax("votes") == F.col("label")).cast("int")).alias(
                "plurality_accuracy"
            ),
            F.expr("avg(int(noisy_label = label)) AS noisy_accuracy"),
        )
        .transform(worst_case.with_epsilon, delta=delta, name="epsilon_worst_case")
        .drop("best_order")
    )

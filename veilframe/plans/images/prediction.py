"""Batch inference and a single differentially private gradient step using the saved linear teachers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.noise import gaussian_sql, key_sql
from veilframe.learning import scoring
from veilframe.learning.blocks import as_examples
from veilframe.operators.images import is_complete, usable
from veilframe.plans.images.preparation import read_images
from veilframe.sources.model_store import convert_linear_models
from veilframe.sources.tables import read_table
from veilframe.validation import require_positive


def read_teachers(spark: SparkSession, tables: str) -> DataFrame:
    """Read the saved linear teachers as a model table."""
    return convert_linear_models(read_table(spark, tables, "teacher_models"))


def _read_linear_teachers(spark: SparkSession, tables: str) -> DataFrame:
    first_teacher = F.min_by(F.struct("weights", "bias"), "teacher_no").alias("model")
    models = (
        read_table(spark, tables, "teacher_models")
        .groupBy("dataset")
        .agg(first_teacher)
    )
    return convert_linear_models(
        models.selectExpr("dataset", "size(model.bias) AS classes", "model.*")
    )


def batch_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Classify all images using each dataset's lowest-numbered teacher.

    Labels are not required, so unlabelled images are also supported.
    """
    examples = as_examples(read_images(spark, tables).filter(is_complete()))
    predictions = scoring.predict(
        examples, _read_linear_teachers(spark, tables), ["dataset"], probabilities=True
    )
    return predictions.selectExpr(
        "example_id AS image_id", "dataset", "probs", "predicted"
    )


def ensemble_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the test images with every teacher for their dataset, returning one row per image and teacher.

    These raw predictions are the input to vote aggregation and are as sensitive as the teacher models.
    """
    examples = as_examples(
        read_images(spark, tables).filter("split = 'test'").filter(is_complete())
    )
    predictions = scoring.predict(
        examples,
        read_teachers(spark, tables),
        ["dataset", "teacher_no"],
        probabilities=True,
    )
    return predictions.selectExpr(
        "example_id AS image_id", "teacher_no", "dataset", "probs", "predicted"
    )


def dp_gradient(
    spark: SparkSession,
    tables: str,
    *,
    clip_norm: float = 1.0,
    noise_multiplier: float = 1.0,
    seed: str | None = None
) -> DataFrame:
    """Sum the training images' clipped gradients for each dataset's first teacher, and add Gaussian noise.

    The last ``input_no`` of each class is its bias term. ``examples`` and ``clipped`` are exact counts, intended for
    the data owner only.
    """
    require_positive(clip_norm=clip_norm, noise_multiplier=noise_multiplier)
    examples = as_examples(usable(read_images(spark, tables), "train"))
    noise_key = key_sql(
        seed, ("gradient", clip_norm, noise_multiplier), "dataset", "position"
    )
    # Round after adding noise to drop the low-order bits, which depend on the order the examples are summed in.
    noisy_sum = F.round(
        F.col("total")
        + F.expr(gaussian_sql(noise_key)) * (noise_multiplier * clip_norm),
        6,
    )
    return scoring.sum_clipped_gradients(
        examples,
        _read_linear_teachers(spark, tables),
        ["dataset", "classes"],
        clip_norm,
    ).select(
        "dataset",
        F.expr(
            "int(if(position < classes * width, position div width, position - classes * width)) AS class_no"
        ),
        F.expr(
            "int(if(position < classes * width, position % width, width)) AS input_no"
        ),
        "examples",
        "clipped",
        noisy_sum.alias("noisy_sum"),
    )

"""Ingest, normalize, shard and split the labelled images."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators import images as image_ops
from veilframe.runtime import checkpoint, resolve_output_folder
from veilframe.sources.image_store import load_images, store_images
from veilframe.sources.tables import read_table
from veilframe.validation import require_positive

MAX_QUERIES = 1000


def read_images(
    spark: SparkSession,
    tables: str,
    datasets: tuple[str, ...] = (),
    store: str | None = None,
) -> DataFrame:
    """Read the labelled images for ``datasets``, or for all datasets if none are specified.

    ``store`` is the output folder of :func:`image_store_load`. If set, images are read only from that store.
    """
    if store:
        dataset_dfs = [
            load_images(spark, f"{store}/images", dataset)
            for dataset in dict.fromkeys(datasets) or [None]
        ]
        return reduce(DataFrame.union, dataset_dfs)
    images = read_table(spark, tables, "labelled_images")
    return images.filter(F.col("dataset").isin(*datasets)) if datasets else images


def image_store_load(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write valid images partitioned by dataset and split, quarantine invalid ones, and return counts by status.

    Writes ``images``, which :func:`veilframe.sources.image_store.load_images` reads by dataset and split.
    """
    load_result = store_images(
        read_images(spark, tables), f"{resolve_output_folder(spark, output)}/images"
    )
    pixel_sum_sql = "aggregate(pixels, 0L, (total, pixel) -> total + pixel)"
    return (
        load_result.all_rows()
        .groupBy(
            "dataset",
            "split",
            "status",
            F.expr("if(status = 'ok', label, NULL) AS label"),
        )
        .agg(
            F.count("*").alias("images"),
            F.expr(f"sum(if(status = 'ok', {pixel_sum_sql}, NULL)) AS pixel_sum"),
        )
    )


def channel_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean and standard deviation of each colour channel over a dataset's training images.

    Test images are excluded to prevent data leakage.
    """
    return image_ops.channel_statistics(
        read_images(spark, tables).filter("split = 'train'")
    )


def normalize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Standardize pixels so that each channel has mean 0 and standard deviation 1 on the training images.

    The same scaling is applied to test images. Use this to prepare features for an external trainer.
    """
    return image_ops.normalize(read_images(spark, tables)).select(
        "image_id", "dataset", "split", "label", "features"
    )


def _read_valid_image_ids(spark: SparkSession, tables: str, split: str) -> DataFrame:
    """Checkpoint a split's valid images without their pixel data, which each ranking pass would otherwise re-read."""
    return checkpoint(
        image_ops.usable(read_images(spark, tables), split).select(
            "image_id", "dataset", "label"
        )
    )


def teacher_shards(
    spark: SparkSession, tables: str, *, teachers: int = 50
) -> DataFrame:
    """Return each training image's teacher assignment under both consecutive and hash-based sharding.

    Consecutive shards are equal in size, but assignments shift when an image is added. Hash-based shards vary in size,
    but assignments are stable.
    """
    require_positive(teachers=teachers)
    return image_ops.with_dataset_position(
        _read_valid_image_ids(spark, tables, "train")
    ).select(
        "image_id",
        "dataset",
        "position",
        image_ops.consecutive_shard(F.lit(teachers)).alias("teacher_no"),
        image_ops.stable_shard(F.lit(teachers)).alias("stable_teacher_no"),
    )


def student_split(
    spark: SparkSession, tables: str, *, queries: int = MAX_QUERIES
) -> DataFrame:
    """Split the test images into the student's query and evaluation sets.

    Query labels are set to null because the student must obtain them from the teachers.
    """
    public_images = image_ops.split_queries(
        _read_valid_image_ids(spark, tables, "test"), queries
    )
    return public_images.selectExpr(
        "image_id", "dataset", "role", "if(role = 'eval', label, NULL) AS label"
    )

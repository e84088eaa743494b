"""Preparing labelled images for learning: validity, channel statistics, teacher shards and the student's split.

An image's ``pixels`` run from 0 to 255, channel after channel, and all images of a ``dataset`` have one shape.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.operators.ranking import with_position
from veilframe.operators.voting import CLASSES
from veilframe.runtime import broadcast_if_small
from veilframe.validation import require_positive

PIXEL_RANGE = 255


def is_complete() -> Column:
    """Whether an image has as many pixels as its shape says."""
    return F.expr("coalesce(size(pixels) = bigint(channels) * height * width, false)")


def has_valid_label(classes: int = CLASSES) -> Column:
    """Whether an image's label is one of the classes."""
    return F.coalesce(F.col("label").between(0, classes - 1), F.lit(False))


def usable(images: DataFrame, split: str) -> DataFrame:
    """The complete, labelled images of one split."""
    return images.filter((F.col("split") == split) & is_complete() & has_valid_label())


def count_usable_images(images: DataFrame) -> DataFrame:
    """Every ``dataset`` with its usable ``train_images`` and ``test_images``, and its ``width`` in pixels.

    It is ``trainable`` if it has images of both kinds and they all have one size.
    """
    is_usable = is_complete() & has_valid_label()
    width = "bigint(channels) * height * width"
    counts = [
        F.count_if(is_usable & (F.col("split") == split)).alias(f"{split}_images")
        for split in ("train", "test")
    ]
    one_size = f"min({width}) = max({width}) AND min(channels) = max(channels)"
    return (
        images.groupBy("dataset")
        .agg(
            *counts,
            F.expr(f"{one_size} AS trainable"),
            F.expr(f"max({width}) AS width"),
        )
        .withColumn(
            "trainable", F.expr("trainable AND train_images > 0 AND test_images > 0")
        )
    )


def channel_statistics(images: DataFrame) -> DataFrame:
    """Per ``dataset`` and ``channel``: ``n_pixels`` and the ``mean`` and population ``std`` of pixel / 255.

    The sums are exact integers. The result therefore does not depend on the order of the images, and a constant
    channel has a deviation of exactly 0.
    """
    return (
        images.filter(is_complete())
        .selectExpr(
            "dataset",
            "pixels",
            "height * width AS area",
            "explode(sequence(0, channels - 1)) AS channel",
        )
        .selectExpr(
            "dataset",
            "channel",
            "explode(slice(pixels, channel * area + 1, area)) AS pixel",
        )
        .groupBy("dataset", "channel")
        .agg(
            F.expr("count(*) AS n_pixels"),
            F.expr("CAST(sum(pixel) AS decimal(19, 0)) AS total"),
            F.expr("CAST(sum(int(pixel) * pixel) AS decimal(19, 0)) AS squares"),
        )
        .selectExpr(
            "dataset",
            "channel",
            "n_pixels",
            f"double(total) / n_pixels / {PIXEL_RANGE} AS mean",
            f"sqrt(n_pixels * squares - total * total) / n_pixels / {PIXEL_RANGE} AS std",
        )
    )


def standardization_params(images: DataFrame) -> DataFrame:
    """Per ``dataset``, the arrays by channel for which (pixel - ``centre``) · ``gain`` has mean 0 and deviation 1.

    A constant channel has the gain 0.
    """
    entry = f"struct(channel, {PIXEL_RANGE} * mean AS centre, coalesce(try_divide(1, {PIXEL_RANGE} * std), 0) AS gain)"
    return (
        channel_statistics(images)
        .groupBy("dataset")
        .agg(F.expr(f"sort_array(collect_list({entry})) AS entries"))
        .select("dataset", "entries.centre", "entries.gain")
    )


def normalize(images: DataFrame) -> DataFrame:
    """Add standardized ``features`` to the complete images of both splits, by their dataset's training statistics."""

    # Array functions are interpreted element by element, which makes them several times slower than this.
    @F.arrow_udf("array<double>")
    def standardize(pixels: pa.Array, centre: pa.Array, gain: pa.Array) -> pa.Array:
        sizes = pixels.value_lengths().to_numpy()
        channels = centre.value_lengths().to_numpy()
        areas = np.repeat(sizes // channels, channels)
        centres, gains = (
            by_channel.flatten().to_numpy().repeat(areas)
            for by_channel in (centre, gain)
        )
        # Adding 0 turns the -0 of a constant channel into 0.
        values = (pixels.flatten().to_numpy() - centres) * gains + 0.0
        return pa.ListArray.from_arrays(
            np.r_[0, sizes.cumsum()].astype(np.int32), values
        )

    features = standardize("pixels", "centre", "gain")
    statistics = broadcast_if_small(
        standardization_params(images.filter("split = 'train'"))
    )
    return (
        images.filter(is_complete())
        .join(statistics, "dataset")
        .select(*images.columns, features.alias("features"))
    )


def with_dataset_position(images: DataFrame) -> DataFrame:
    """Add each image's ``position`` by ``image_id`` within its dataset, and the dataset's size ``group_rows``."""
    return with_position(images, ["dataset"], "image_id")


def shard_size(teachers: Column) -> Column:
    """The size of each of ``teachers`` equal shards of ``group_rows`` images."""
    return F.call_function("div", F.col("group_rows"), teachers)


def consecutive_shard(teachers: Column) -> Column:
    """The teacher whose run of consecutive positions holds an image; null for the remainder that fills no shard."""
    size = shard_size(teachers)
    return F.when(
        F.col("position") < size * teachers,
        F.call_function("div", F.col("position"), size).cast("int"),
    )


def stable_shard(teachers: Column) -> Column:
    """A teacher chosen by ``image_id`` alone, so that adding or removing one image affects one teacher only."""
    return F.pmod(F.xxhash64("image_id"), teachers).cast("int")


def split_queries(images: DataFrame, max_queries: int) -> DataFrame:
    """Give each dataset's first images by id the ``role`` 'query', and the rest 'eval'.

    At most half become queries, so some always remain for evaluation. Also adds the image's ``position`` and the
    numbers of both kinds, ``queries`` and ``eval_images``.
    """
    require_positive(max_queries=max_queries)
    return (
        with_dataset_position(images)
        .withColumn("queries", F.expr(f"least({max_queries:d}, group_rows div 2)"))
        .selectExpr(
            "*",
            "group_rows - queries AS eval_images",
            "if(position < queries, 'query', 'eval') AS role",
        )
    )

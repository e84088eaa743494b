"""Teacher ensembles, with each teacher trained on its own shard of a dataset's private training images.

The privacy guarantee requires disjoint shards, so a saved teacher is only reused if its shard digest is unchanged.
The channel statistics used to standardize pixels are shared across teachers and treated as public.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import explode_grid
from veilframe.learning.blocks import as_examples, hash_to_block
from veilframe.learning.sgd import TrainingConfig, fit_classifiers
from veilframe.operators import images as image_ops
from veilframe.runtime import broadcast_if_small, checkpoint, run_concurrently
from veilframe.sources import model_store
from veilframe.validation import require_positive

TEACHER_KEYS = ["dataset", "nb_teachers", "teacher_no"]
_SHARD_KEYS = [*TEACHER_KEYS, "first_id", "last_id", "digest"]

# Teachers are trained and saved in waves of about this many examples per core, counting each example once per epoch.
WAVE_EXAMPLES_PER_CORE = 5_000_000
# Each wave requires a full scan of the images, so cap the number of waves and let them grow larger instead.
MAX_WAVES = 4


@dataclass(frozen=True)
class EnsembleConfig:
    """Configuration for one ensemble per combination of dataset, size in ``sizes`` and epoch count in ``epochs``.

    By default, shards are equal-sized ranges of consecutive ids, so adding an image can shift them all. With
    ``stable_shards``, images are hash-partitioned by id, so adding or removing one only retrains a single teacher.
    """

    sizes: Sequence[int]
    epochs: Sequence[int]
    recipe: TrainingConfig = TrainingConfig()
    stable_shards: bool = False

    def __post_init__(self) -> None:
        require_positive(teachers=min(self.sizes), epochs=min(self.epochs))


def describe_shards(train_images: DataFrame, config: EnsembleConfig) -> DataFrame:
    """Return each shard's ``examples`` count, ``first_id``, ``last_id`` and a ``digest`` of its data and training config."""
    content_hash = F.xxhash64(F.lit(repr(config.recipe)), "image_id", "label", "pixels")
    image_hashes = train_images.select(
        "dataset", "image_id", content_hash.alias("content")
    )
    num_teachers = F.col("nb_teachers")
    if config.stable_shards:
        teacher_no = image_ops.stable_shard(num_teachers)
    else:
        image_hashes = image_ops.with_dataset_position(checkpoint(image_hashes))
        teacher_no = image_ops.consecutive_shard(num_teachers)
    return (
        image_hashes.withColumn("nb_teachers", explode_grid(config.sizes))
        .groupBy("dataset", "nb_teachers", teacher_no.alias("teacher_no"))
        .agg(
            F.count("*").alias("examples"),
            F.min("image_id").alias("first_id"),
            F.max("image_id").alias("last_id"),
            F.bit_xor("content").alias("digest"),
        )
        .filter("teacher_no IS NOT NULL")
    )


def _get_shard_images(
    train_images: DataFrame, shards: DataFrame, config: EnsembleConfig
) -> DataFrame:
    """Return the images in the given shards, using a lookup join to avoid shuffling pixels just to number the rows."""
    if config.stable_shards:
        assigned = train_images.withColumn("nb_teachers", explode_grid(config.sizes))
        assigned = assigned.withColumn(
            "teacher_no", image_ops.stable_shard(F.col("nb_teachers"))
        )
        return assigned.join(broadcast_if_small(shards), TEACHER_KEYS)
    sorted_shards = F.expr(
        "sort_array(collect_list(struct(last_id, first_id, teacher_no, examples, digest))) AS shards"
    )
    lookup = (
        shards.groupBy("dataset", "nb_teachers")
        .agg(sorted_shards)
        .selectExpr("*", "shards.last_id AS ends")
    )
    assigned = train_images.join(broadcast_if_small(lookup), "dataset").withColumn(
        "below", F.lit(0)
    )
    # Binary search for the number of shards whose last_id is less than image_id.
    for step in (2**power for power in reversed(range(max(config.sizes).bit_length()))):
        assigned = assigned.withColumn(
            "below",
            F.expr(f"below + if(get(ends, below + {step - 1}) < image_id, {step}, 0)"),
        )
    return assigned.selectExpr("*", "inline(slice(shards, below + 1, 1))").filter(
        "image_id >= first_id"
    )


def _count_waves(untrained_shards: DataFrame, epochs: int) -> int:
    """Choose a wave count that limits work lost on interruption while keeping all cores busy; 0 if nothing needs training."""
    num_teachers, num_examples = untrained_shards.agg(
        F.count("*"), F.sum("examples")
    ).first()
    cores = untrained_shards.sparkSession.sparkContext.defaultParallelism
    return num_teachers and min(
        math.ceil(
            min(num_teachers, num_examples * epochs / WAVE_EXAMPLES_PER_CORE) / cores
        ),
        MAX_WAVES,
    )


def ensure_teachers(
    images: DataFrame,
    store_path: str,
    config: EnsembleConfig,
    predicate: Column | None = None,
) -> DataFrame:
    """Train and save any teachers missing from ``store_path``, then load and return all requested teachers.

    ``reused`` flags the teachers that were already saved. A single fit covers all requested epoch counts. Teachers are
    trained and committed in waves, and their weights are independent of the other teachers in the wave. A job can
    therefore be interrupted, or restricted to teachers matching ``predicate``, and resumed later with the same result.
    """
    spark = images.sparkSession
    train_images = image_ops.usable(images, "train")
    shards = describe_shards(train_images, config)
    saved = model_store.load_teachers(spark, store_path).selectExpr(
        *_SHARD_KEYS, "epoch", "true AS reused"
    )
    requested = (
        (shards if predicate is None else shards.filter(predicate))
        .withColumn("epoch", explode_grid(config.epochs))
        .join(saved, [*_SHARD_KEYS, "epoch"], "left")
        .fillna(False, ["reused"])
    )
    requested, scaling = run_concurrently(
        spark,
        lambda: checkpoint(requested),
        lambda: broadcast_if_small(
            image_ops.standardization_params(images.filter("split = 'train'"))
        ),
    )
    missing = requested.filter("NOT reused")
    untrained_shards = missing.select(*_SHARD_KEYS, "examples").distinct()
    num_waves = _count_waves(untrained_shards, max(config.epochs))
    for wave in range(num_waves):
        wave_shards = untrained_shards.filter(
            hash_to_block(F.struct(*TEACHER_KEYS), F.lit(num_waves)) == wave
        )
        examples = as_examples(_get_shard_images(train_images, wave_shards, config))
        trained = fit_classifiers(
            examples, _SHARD_KEYS, scaling, config.epochs, config.recipe
        )
        model_store.save_teachers(
            trained.join(missing, [*_SHARD_KEYS, "epoch"], "left_semi"), store_path
        )
    return checkpoint(model_store.with_models(requested, store_path))

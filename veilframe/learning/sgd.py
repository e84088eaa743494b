"""Non-private training of multiple classifiers at once, using mini-batch SGD with momentum.

The algorithm is the same at every data size. A model's n examples are indexed once, ordered by a hash of their ids. Each
epoch shuffles them with a random affine permutation, (stride * index + offset) mod n, which avoids a sort, and splits
them into batches, keeping the final partial batch. Each batch, with mean gradient g, updates v = momentum * v + g and
then w = w - step_size * v.

:func:`fit_across_tasks` aggregates each gradient across the cluster and is intended for whole datasets.
:func:`fit_classifiers` trains each model within a single task and is intended for many small models, such as teachers.
Both produce the same weights.
"""

import math
import random
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilframe.arrow import split_by_key, to_matrix
from veilframe.functions.literals import to_ddl
from veilframe.functions.noise import make_rng
from veilframe.learning import data_parallel
from veilframe.learning.blocks import (
    MAX_BLOCK_VALUES,
    MODEL_SCHEMA,
    block_capacity,
    draw_sql,
    derive_salt,
)
from veilframe.learning.network import (
    gradient_sum,
    initial_weights,
    layer_widths,
    standardize,
)
from veilframe.operators.joins import join_null_safe
from veilframe.operators.ranking import with_position
from veilframe.operators.voting import CLASSES
from veilframe.runtime import broadcast_if_small, checkpoint, create_local_table
from veilframe.validation import require_positive

# Steps per epoch when no batch size is given. Fixed, so the number of Spark jobs does not grow with the data.
BATCHES_PER_EPOCH = 2
_MODELS_PER_STACK = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``hidden`` is the width of the hidden layer, or 0 for a linear model.

    If ``batch_size`` is None, each epoch has ``BATCHES_PER_EPOCH`` batches. ``seed`` controls the batch order and need
    not be secret.
    """

    hidden: int = 0
    classes: int = CLASSES
    batch_size: int | None = 64
    step_size: float = 0.03
    momentum: float = 0.9
    weight_decay: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        require_positive(batch_size=self.batch_size, step_size=self.step_size)


class NonPrivateRun(data_parallel.Run):
    """SGD state for one model. ``settings`` holds its values for ``keys`` and its example and feature counts."""

    takes = "({} * position + {}) % {} div {} = {}"

    def __init__(
        self,
        settings: dict,
        keys: Sequence[str],
        epochs: Sequence[int],
        recipe: TrainingConfig,
    ) -> None:
        self._count = settings["examples"]
        self._decay = recipe.weight_decay
        self._batch_size = recipe.batch_size or math.ceil(
            self._count / BATCHES_PER_EPOCH
        )
        self._random = random.Random(recipe.seed)
        self._shuffles = []
        layers = layer_widths(settings["width"], recipe.hidden, recipe.classes)
        weights = initial_weights(
            layers, make_rng(recipe.seed, *map(settings.get, keys))
        )
        steps = math.ceil(self._count / self._batch_size)
        super().__init__(
            settings | {"step_size": recipe.step_size},
            layers,
            weights,
            epochs,
            steps,
            recipe.momentum,
        )

    def draw(self, step: int) -> tuple[int, int, int, int, int]:
        """Return the sampling parameters for ``step``: stride, offset, example count, batch size and batch index."""
        epoch, batch_index = divmod(step - 1, self.steps_per_epoch)
        while len(self._shuffles) <= epoch:
            # Cap the stride so that stride * position fits in 64 bits.
            stride = self._random.randint(1, min(self._count, 2**62 // self._count))
            if math.gcd(stride, self._count) == 1:
                self._shuffles.append((stride, self._random.randrange(self._count)))
        return *self._shuffles[epoch], self._count, self._batch_size, batch_index

    def batch(self, step: int) -> np.ndarray:
        """Return the positions that satisfy the :attr:`takes` predicate, by inverting the permutation."""
        stride, offset, count, size, index = self.draw(step)
        return (
            (np.arange(index * size, min(index * size + size, count)) - offset)
            * pow(stride, -1, count)
            % count
        )

    def slope(self, step: int, gradient: np.ndarray) -> np.ndarray:
        """Return the mean batch gradient plus the weight decay term."""
        remaining = self._count - (step - 1) % self.steps_per_epoch * self._batch_size
        return gradient / min(self._batch_size, remaining) + self._decay * self.weights


def _fit_stack(
    rows: pa.RecordBatch,
    keys: Sequence[str],
    epochs: Sequence[int],
    recipe: TrainingConfig,
) -> Iterator[dict]:
    """Train a stack of same-shape models, one per row, each with its own ordered ``features`` and ``labels``.

    All models use the same batch positions at each step, so the update is vectorized across them. The elapsed time is
    split evenly between the models.
    """
    start_time = time.perf_counter()
    models = rows.drop_columns(["features", "labels"]).to_pylist()
    labels = to_matrix(rows["labels"])
    runs = [NonPrivateRun(model, keys, epochs, recipe) for model in models]
    features = to_matrix(rows["features"].flatten()).reshape(*labels.shape, -1)
    inputs = np.stack(
        [
            standardize(x, model["centre"], model["gain"])
            for x, model in zip(features, models)
        ]
    )
    stack = runs[0]
    stack.weights = np.stack([run.weights for run in runs], dtype=inputs.dtype)
    for step in range(1, stack.steps + 1):
        batch = stack.batch(step)
        gradient, _ = gradient_sum(
            stack.weights,
            stack.layers,
            inputs.take(batch, axis=1),
            labels.take(batch, axis=1),
        )
        stack.advance(
            step,
            gradient,
            (time.perf_counter() - start_time) / len(models) - stack.seconds,
        )
    for snapshot in stack.snapshots:
        for model, weights in zip(models, snapshot["weights"].astype(float)):
            yield snapshot | model | {"weights": weights}


def _assign_stacks_to_tasks(
    models: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each model's ``task`` assignment and the number of tasks.

    Same-shape models are grouped into stacks of at most one block. The task count is chosen to keep all cores busy and
    limit each task to about one block, regardless of the number of shuffle partitions.
    """
    spark = models.sparkSession
    shape_cols = ["examples", "width"]
    shape_counts = sorted(models.groupBy(*shape_cols).count().collect(), reverse=True)
    total_values = sum(map(math.prod, shape_counts))
    target_tasks = 2 * spark.sparkContext.defaultParallelism
    max_stack_values = min(MAX_BLOCK_VALUES, total_values // target_tasks)
    layout = []
    total_stacks = 0
    for num_examples, width, num_models in shape_counts:
        num_stacks = math.ceil(
            num_models
            / min(
                max(max_stack_values // max(num_examples * width, 1), 1),
                _MODELS_PER_STACK,
            )
        )
        layout.append((num_examples, width, total_stacks, num_stacks))
        total_stacks += num_stacks
    num_tasks = max(
        min(total_stacks, max(target_tasks, 4 * total_values // MAX_BLOCK_VALUES)), 1
    )
    joined = models.join(
        create_local_table(
            spark, layout, "examples bigint, width int, first_stack int, stacks int"
        ),
        shape_cols,
    )
    stack_id = F.col("first_stack") + F.row_number().over(
        Window.partitionBy(*shape_cols).orderBy(*keys)
    ) % F.col("stacks")
    return (
        broadcast_if_small(joined.select(*keys, (stack_id % num_tasks).alias("task"))),
        num_tasks,
    )


def _prepare_training_inputs(
    examples: DataFrame, keys: Sequence[str], scaling: DataFrame, recipe: TrainingConfig
) -> tuple[DataFrame, DataFrame, str]:
    """Return the examples with hashed ids, the per-model settings and the output schema."""
    hashed_id = F.expr(draw_sql(f"{derive_salt(recipe.seed)}L")).alias("example_id")
    sizes = examples.groupBy(*keys).agg(
        F.count("*").alias("examples"), F.max(F.size("features")).alias("width")
    )
    schema = f"{to_ddl(examples, keys)}, epoch int, examples bigint, seconds double, {MODEL_SCHEMA}"
    return (
        examples.select(*keys, hashed_id, "features", "label"),
        checkpoint(sizes.join(scaling, "dataset")),
        schema,
    )


def fit_across_tasks(
    examples: DataFrame,
    keys: Sequence[str],
    scaling: DataFrame,
    epochs: Sequence[int],
    recipe: TrainingConfig,
) -> DataFrame:
    """Fit one classifier per group of ``examples`` and return a snapshot for each ``epoch`` in ``epochs``.

    ``keys`` are the grouping columns and must include ``dataset``. ``scaling`` is a lookup table of each dataset's
    ``centre`` and ``gain``. Each snapshot includes that model's cumulative training time in ``seconds``.
    """
    require_positive(epochs=min(epochs))
    hashed_examples, models, schema = _prepare_training_inputs(
        examples, keys, scaling, recipe
    )
    max_examples = models.agg(F.max("examples")).first()[0] or 0
    # The hashes are uniform over 64 bits, so this many low bits gives about a thousand rows per bucket.
    indexed_examples = with_position(
        hashed_examples,
        keys,
        "example_id",
        bucket_bits=min(74 - max_examples.bit_length(), 63),
    )
    runs = (
        NonPrivateRun(model.asDict(), keys, epochs, recipe)
        for model in models.toLocalIterator()
    )
    return data_parallel.train(indexed_examples.drop("group_rows"), keys, runs, schema)


def fit_classifiers(
    examples: DataFrame,
    keys: Sequence[str],
    scaling: DataFrame,
    epochs: Sequence[int],
    recipe: TrainingConfig,
) -> DataFrame:
    """Like :func:`fit_across_tasks`, but train each group that fits in one block entirely within a single task."""
    require_positive(epochs=min(epochs))
    hashed_examples, models, schema = _prepare_training_inputs(
        examples, keys, scaling, recipe
    )
    fits_in_block = F.col("examples") <= block_capacity()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    small_models = models.where(fits_in_block)
    large_models = models.where(~fits_in_block)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stack in (
            rows
            for batch in batches
            for rows in split_by_key(batch, ["examples", "width"], _MODELS_PER_STACK)
        ):
            yield pa.RecordBatch.from_pylist(
                list(_fit_stack(stack, keys, epochs, recipe)), arrow_schema
            )

    def fit_within_tasks() -> DataFrame:
        assignments, num_tasks = _assign_stacks_to_tasks(small_models, keys)
        partitioned = join_null_safe(
            hashed_examples, assignments, keys
        ).repartitionById(num_tasks, "task")
        sorted_examples = F.expr(
            "sort_array(collect_list(struct(example_id, label, features))) AS block"
        )
        blocks = (
            partitioned.groupBy("task", *keys)
            .agg(sorted_examples)
            .join(scaling, "dataset")
        )
        shape_exprs = "size(block) AS examples", "size(block[0].features) AS width"
        blocks = blocks.selectExpr(
            *keys,
            *shape_exprs,
            "centre",
            "gain",
            "block.label AS labels",
            "block.features",
        )
        return checkpoint(
            blocks.sortWithinPartitions("examples", "width").mapInArrow(
                fit_partition, schema
            )
        )

    if large_models.isEmpty():
        return fit_within_tasks()
    large_model_examples = join_null_safe(
        examples, broadcast_if_small(large_models.select(*keys)), keys, "left_semi"
    )
    return fit_within_tasks().union(
        fit_across_tasks(large_model_examples, keys, scaling, epochs, recipe)
    )

"""Data-parallel gradient descent with momentum, where each step is one Spark job over all partitions.

The examples are partitioned and cached once, regardless of how many models train on them. In each step, the JVM samples
each model's batch and sends only those rows to Python. Every task computes partial gradient sums for all models, which
are then aggregated. As a result, a step takes about as long for a grid of runs as for a single run, and the trained
models do not depend on the partitioning.

Steps run sequentially and each launches a job, so use large batches for large tables. A private run that is trained
independently can also use small batches; see :mod:`veilframe.learning.legs`.
"""

import gc
import itertools
import math
import time
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import nullcontext
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from veilframe import runtime
from veilframe.arrow import append_columns, from_matrix, split_by_key, to_matrix
from veilframe.functions.literals import to_ddl
from veilframe.learning import blocks, legs
from veilframe.learning.network import gradient_sum, standardize
from veilframe.operators.joins import join_null_safe

# Minimum number of examples that justifies a separate task.
LEAST_TASK_EXAMPLES = 512
# Beyond a few tasks, each needs enough examples to amortize its startup overhead, which recurs in every step.
_FEW_TASKS, _BUSY_TASK_EXAMPLES = 8, 2**15
_MAX_CONCURRENT_SLOTS = 4
_MASK_BITS = 32
# Maximum bytes of partial sums to aggregate per step on the driver and in a single task, respectively.
_FETCHED_BYTES, _ADDED_BYTES = 2**20, 2**24


class Run(ABC):
    """Training state of one model. Subclasses define batch sampling and how a gradient becomes an update.

    ``settings`` holds the ``step_size`` and the feature scaling parameters ``centre`` and ``gain``. After each epoch in
    ``epochs``, a copy of the settings is appended to ``snapshots``, along with the model and the elapsed ``seconds``.
    """

    # SQL predicate that selects a step's batch, with a ``{}`` placeholder for each value returned by ``draw``.
    takes: str
    clip_norm: float | None = None
    # Probability that an example is in a batch, if examples are sampled independently (Poisson sampling).
    sample_rate: float | None = None

    def __init__(
        self,
        settings: dict,
        layers: list[int],
        weights: np.ndarray,
        epochs: Collection[int],
        steps_per_epoch: int,
        momentum: float,
    ) -> None:
        self.settings = settings
        self.layers = layers
        self.weights = weights
        self.epochs = epochs
        self.steps_per_epoch = steps_per_epoch
        self.steps = max(epochs) * steps_per_epoch
        self._momentum = momentum
        self._velocity = 0.0
        self.seconds = 0.0
        self.snapshots: list[dict] = []

    @abstractmethod
    def draw(self, step: int) -> Sequence[int]:
        """Return the sampling parameters to substitute into :attr:`takes` for a step. Steps are numbered from 1."""

    @abstractmethod
    def slope(self, step: int, gradient: np.ndarray) -> np.ndarray:
        """Compute the step's velocity increment from the sum of its batch's gradients."""

    def advance(self, step: int, gradient: np.ndarray, seconds: float = 0.0) -> None:
        """Apply one momentum update. ``seconds`` is the time spent computing ``gradient``."""
        velocity = self._momentum * self._velocity + self.slope(step, gradient)
        self.arrive(
            step,
            self.weights - self.settings["step_size"] * velocity,
            velocity,
            seconds,
        )

    @property
    def state(self) -> np.ndarray:
        """The stacked weights and velocity after the latest step."""
        return np.stack([self.weights, self._velocity])

    def arrive(
        self, step: int, weights: np.ndarray, velocity: np.ndarray, seconds: float
    ) -> None:
        """Set the :attr:`state` after a step, add ``seconds`` to the elapsed time, and save a snapshot if due."""
        self.weights, self._velocity = weights, velocity
        self.seconds += seconds
        epoch, step_in_epoch = divmod(step, self.steps_per_epoch)
        if not step_in_epoch and epoch in self.epochs:
            model = {
                "epoch": epoch,
                "seconds": self.seconds,
                "layers": self.layers,
                "weights": self.weights,
            }
            self.snapshots.append(self.settings | model)


Slots = Sequence[Sequence[Run]]
"""The runs that train on each ``slot`` of the partitioned examples."""


def _count_tasks(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks per step: at most one per core, unless each would exceed one block of examples."""
    cores = spark.sparkContext.defaultParallelism
    busy_tasks = min(
        rows // _BUSY_TASK_EXAMPLES,
        cores * math.ceil(rows / cores / blocks.BLOCK_EXAMPLES),
    )
    return min(
        runtime.parallelism(spark),
        math.ceil(rows / LEAST_TASK_EXAMPLES),
        max(busy_tasks, _FEW_TASKS),
    )


def _partition_examples(
    examples: DataFrame, keys: Sequence[str], groups: Collection[tuple], rows: int
) -> DataFrame:
    """Select the examples in ``groups``, tag each with its group's ``slot``, and repartition them evenly.

    The fields that Python needs are serialized into one binary ``packed`` column, so they are transferred as a byte
    copy instead of being converted column by column and element by element.
    """
    spark = examples.sparkSession
    slots = [(*group, slot) for slot, group in enumerate(groups)]
    slots = F.broadcast(
        runtime.create_local_table(spark, slots, f"{to_ddl(examples, keys)}, slot int")
    )
    joined_df = (
        join_null_safe(examples, slots, keys)
        .drop(*keys)
        .repartition(_count_tasks(spark, rows), "example_id")
    )
    packed = F.arrow_udf(blocks.pack_examples, "binary")("slot", "label", "features")
    sorted_df = joined_df.sortWithinPartitions("slot", "example_id")
    return runtime.checkpoint(
        sorted_df.withColumn("packed", packed).drop("label", "features")
    )


def _long_array_sql(numbers: Iterable[int | None]) -> str:
    return f"array({', '.join('bigint(NULL)' if number is None else f'{number}L' for number in numbers)})"


def _sampled_in_any_step_sql(slots: Slots, steps: Sequence[int]) -> str:
    """Build a SQL predicate matching rows that any run in their slot samples in any of the ``steps``."""
    draws = (
        (run.draw(step) for run in runs for step in steps if step <= run.steps)
        for runs in slots
    )
    draws_sql = ", ".join(
        f"array({', '.join(map(_long_array_sql, slot_draws))})" for slot_draws in draws
    )
    run = next(itertools.chain(*slots))
    predicate = run.takes.format(*(f"draw[{i}]" for i in range(len(run.draw(1)))))
    return f"exists(array({draws_sql})[slot], draw -> {predicate})"


def _sample_batch(examples: DataFrame, slots: Slots, step: int) -> DataFrame:
    """Return the rows sampled by any run in a step. If a slot has several runs, add mask columns with one bit per run.

    The predicates are unrolled because Spark would interpret a lambda for every row. The sampling parameters are passed
    in arrays, which are not inlined in the generated code, so that code is compiled once for all steps.
    """
    template = next(itertools.chain(*slots)).takes
    predicates = []
    for runs_at_index in itertools.zip_longest(*slots):
        params = itertools.zip_longest(
            *(run.draw(step) if run else () for run in runs_at_index)
        )
        predicates.append(
            f"({template.format(*(f'{_long_array_sql(values)}[slot]' for values in params))}) IS TRUE"
        )
    masks = [
        " | ".join(
            f"shiftleft(bigint({predicate}), {bit})"
            for bit, predicate in enumerate(chunk)
        )
        + f" AS mask{i}"
        for i, chunk in enumerate(itertools.batched(predicates, _MASK_BITS))
    ]
    return examples.where(" OR ".join(predicates)).selectExpr(
        "packed", *(masks if len(predicates) > 1 else [])
    )


def _filter_for_run(
    run_index: int, rows: pa.RecordBatch, *columns: np.ndarray
) -> Sequence[np.ndarray]:
    """Filter ``columns``, aligned with ``rows`` from :func:`_sample_batch`, to the sample of one run in the slot."""
    if "mask0" not in rows.schema.names:
        return columns
    mask_index, bit = divmod(run_index, _MASK_BITS)
    indices = np.flatnonzero(rows[f"mask{mask_index}"].to_numpy() & (1 << bit) != 0)
    return [column.take(indices, axis=0) for column in columns]


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from the worker's GC pass after each task, as scanning them takes longer than a step."""
    gc.collect()
    gc.freeze()


def _task_gradients(sample: DataFrame, slots: Slots, dtype: np.dtype) -> DataFrame:
    """Return one row per task, concatenating every run's partial gradient sum and compute time in seconds."""
    models = [
        [(run.weights, run.layers, run.clip_norm) for run in runs] for runs in slots
    ]
    scalings = [
        runs and (runs[0].settings["centre"], runs[0].settings["gain"])
        for runs in slots
    ]

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        sums = [
            [np.zeros(len(weights) + 1) for weights, *_ in slot_models]
            for slot_models in models
        ]
        batches = (
            append_columns(batch, {"slot": blocks.unpack_slots(batch["packed"])})
            for batch in batches
            if batch.num_rows
        )
        for rows in (
            group for batch in batches for group in split_by_key(batch, ["slot"])
        ):
            slot, (features, labels) = rows["slot"][0].as_py(), blocks.unpack_examples(
                rows["packed"], dtype
            )
            inputs = standardize(features, *scalings[slot])
            for run_index, (total, (weights, layers, clip_norm)) in enumerate(
                zip(sums[slot], models[slot])
            ):
                start_time = time.perf_counter()
                total[:-1] += gradient_sum(
                    weights,
                    layers,
                    *_filter_for_run(run_index, rows, inputs, labels),
                    clip_norm,
                )[0]
                total[-1] += time.perf_counter() - start_time
        yield pa.record_batch(
            {
                "gradient": from_matrix(
                    np.concatenate(list(itertools.chain(*sums)))[None]
                )
            }
        )

    return sample.mapInArrow(sum_gradients, "gradient array<double>")


def _add_up(gradients: DataFrame, tasks: int, length: int) -> np.ndarray:
    """Sum the partial gradients on the driver if they are small; otherwise sum on the cluster and collect the total."""
    total_bytes = 8 * tasks * length
    if total_bytes <= min(_FETCHED_BYTES, runtime.BROADCAST_BYTES):
        return to_matrix(gradients.toArrow()["gradient"]).sum(axis=0)
    exploded_df = gradients.repartition(
        math.ceil(total_bytes / _ADDED_BYTES)
    ).selectExpr("posexplode(gradient)")
    return (
        exploded_df.groupBy("pos")
        .agg(F.expr("sum(col) AS total"))
        .toArrow()
        .sort_by("pos")["total"]
        .to_numpy()
    )


def _train_in_lockstep(examples: DataFrame, slots: Slots, dtype: np.dtype) -> None:
    """Advance all runs together until the last has finished.

    Each step's wall-clock time is attributed to its runs in proportion to their task compute time. At low sample rates,
    one pass caches the rows sampled in a window of steps, and those steps scan only the cached subset.
    """
    tasks = examples.rdd.getNumPartitions()
    last_step = max(run.steps for run in itertools.chain(*slots))
    sampled_fraction = max(
        sum(1 / run.steps_per_epoch for run in runs) for runs in slots
    )
    window_size = max(int(sampled_fraction**-0.5), 1)
    start_time = time.perf_counter()
    for steps in itertools.batched(range(1, last_step + 1), window_size):
        cached_subset = window_size > 1 and runtime.cached(
            examples.where(_sampled_in_any_step_sql(slots, steps))
        )
        with cached_subset or nullcontext(examples) as candidates_df:
            for step in steps:
                slots = [[run for run in runs if step <= run.steps] for runs in slots]
                sample, runs = _sample_batch(candidates_df, slots, step), list(
                    itertools.chain(*slots)
                )
                offsets = list(
                    itertools.accumulate(len(run.weights) + 1 for run in runs)
                )
                totals = np.split(
                    _add_up(_task_gradients(sample, slots, dtype), tasks, offsets[-1]),
                    offsets[:-1],
                )
                # The small constant splits the time evenly when no run sampled any rows.
                run_times, elapsed = (
                    np.array([total[-1] for total in totals]) + 1e-9,
                    time.perf_counter() - start_time,
                )
                start_time += elapsed
                for run, total, seconds in zip(
                    runs, totals, elapsed * run_times / run_times.sum()
                ):
                    run.advance(step, total[:-1], seconds)


def _train_independently(examples: DataFrame, slots: Slots, dtype: np.dtype) -> None:
    """Train each run separately. Runs within a slot are sequential, and a few slots are processed concurrently."""

    def train_slot(slot: int) -> None:
        for run in slots[slot]:
            if run.sample_rate and legs.is_small_batch_run(run):
                legs.train_run(examples.where(f"slot = {slot}"), run, dtype)
            else:
                _train_in_lockstep(
                    examples,
                    [[run] if i == slot else [] for i in range(len(slots))],
                    dtype,
                )

    for slot_ids in itertools.batched(range(len(slots)), _MAX_CONCURRENT_SLOTS):
        runtime.run_concurrently(
            examples.sparkSession, *(partial(train_slot, slot) for slot in slot_ids)
        )


def _group_into_waves(runs: Iterable[Run]) -> Iterator[list[Run]]:
    """Group the runs so that the weights held on the driver at any one time stay within the broadcast threshold."""
    wave, wave_bytes = [], 0
    for run in runs:
        run_bytes = run.weights.nbytes * len(run.epochs)
        if wave and wave_bytes + run_bytes > runtime.BROADCAST_BYTES:
            yield wave
            wave, wave_bytes = [], 0
        wave.append(run)
        wave_bytes += run_bytes
    if wave:
        yield wave


def train(
    examples: DataFrame,
    keys: Sequence[str],
    runs: Iterable[Run],
    schema: str,
    *,
    together: bool = True,
) -> DataFrame:
    """Train ``runs`` of the same type to completion and return their snapshots with the given ``schema``.

    Each run trains on the examples that match its settings on ``keys``; its ``examples`` setting gives their count.
    If ``together`` is false, each run is trained separately and its ``seconds`` include the full cost of its steps.
    The examples are checkpointed, so losing an executor only requires rereading its partitions.
    """
    spark = examples.sparkSession
    dtype = to_arrow_type(examples.schema["features"].dataType).value_type
    result_dfs = [runtime.create_local_table(spark, [], schema)]
    for wave in _group_into_waves(runs):
        groups = defaultdict(list)
        for run in wave:
            groups[tuple(run.settings[key] for key in keys)].append(run)
        num_rows = sum(
            group_runs[0].settings["examples"] for group_runs in groups.values()
        )
        with runtime.cached(
            _partition_examples(examples, keys, groups, num_rows)
        ) as partitioned_df:
            (_train_in_lockstep if together else _train_independently)(
                partitioned_df, list(groups.values()), dtype.to_pandas_dtype()
            )
        models = [
            [model[name] for name in result_dfs[0].columns]
            for run in wave
            for model in run.snapshots
        ]
        result_dfs.append(
            runtime.checkpoint(runtime.create_local_table(spark, models, schema))
        )
    return reduce(DataFrame.union, result_dfs)

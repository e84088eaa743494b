"""Private descent with batches that are too small to be worth a job each, or more than one task.

The cluster draws an epoch's batches in one pass over the examples. The steps, which cannot overlap, are then taken in
*legs*: a task gets the batches of consecutive steps, takes those steps in order, and hands back only the weights and
their velocity. A leg is about half an epoch, or less if that would be more than a block of examples.

Asking every example about every step would be quadratic, as the steps grow with the examples. So a long epoch is cut
into *spans* of steps. An example is asked once per span whether any of its steps takes it, and only then which do.
"""

import copy
import itertools
import math
import time
from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veilframe import runtime
from veilframe.arrow import from_matrix, to_matrix
from veilframe.learning.blocks import block_capacity_for_width, unpack_examples
from veilframe.learning.network import gradient_sum, standardize

if TYPE_CHECKING:
    from veilframe.learning.private_descent import PrivateRun

SPANS_PER_EPOCH = 128
# A larger batch is worth summing across tasks, and an epoch of fewer steps gains nothing from legs.
_MOST_BATCH, _LEAST_EPOCH_STEPS = 2**13, 6


def _steps_per_block(run: "PrivateRun") -> int:
    return int(
        block_capacity_for_width(run.settings["width"])
        / (run.sample_rate * run.settings["examples"])
    )


def is_small_batch_run(run: "PrivateRun") -> bool:
    """Whether a run takes many steps with small batches."""
    small = (
        run.sample_rate < 1
        and run.sample_rate * run.settings["examples"] <= _MOST_BATCH
    )
    return (
        small and min(run.steps_per_epoch, _steps_per_block(run)) >= _LEAST_EPOCH_STEPS
    )


def _split_epoch(run: "PrivateRun", epoch: range) -> list[Sequence[range]]:
    """The steps of an ``epoch`` as legs, each a series of spans."""
    length = min(math.ceil(len(epoch) / SPANS_PER_EPOCH), _steps_per_block(run))
    spans = [epoch[start : start + length] for start in range(0, len(epoch), length)]
    return list(
        itertools.batched(
            spans, min(math.ceil(len(spans) / 2), _steps_per_block(run) // length)
        )
    )


def _sample_spans(
    examples: DataFrame, run: "PrivateRun", spans: Sequence[range]
) -> DataFrame:
    """Every example once for each ``span`` that takes it. The order lets a leg skip the cached rows of the others."""
    draws = ", ".join(
        "struct({}L, {}L, {}L)".format(span[0], *run.draw(span[0], len(span)))
        for span in spans
    )
    asked = examples.selectExpr("*", f"inline(array({draws})) AS (span, salt, highest)")
    drawn = asked.filter(run.takes.format("salt", "highest"))
    return drawn.selectExpr("span", "example_id", "packed").sortWithinPartitions("span")


def _train_segment(
    run: "PrivateRun", leg: Sequence[range], drawn: pa.Table | None, dtype: np.dtype
) -> np.ndarray:
    """The state of ``run`` after a leg, for which ``drawn`` has the rows, if any. An empty batch still gets noise."""
    run, scaling = copy.copy(run), (run.settings["centre"], run.settings["gain"])
    run.snapshots, spans = [], drawn["span"].to_numpy() if drawn else np.empty(0)
    for span in leg:
        inputs = np.empty((0, run.layers[0]))
        labels = np.empty(0, int)
        if len(members := np.flatnonzero(spans == span[0])):
            rows = drawn.take(
                members[
                    np.argsort(drawn["example_id"].to_numpy()[members], kind="stable")
                ]
            )
            features, labels = unpack_examples(rows["packed"].combine_chunks(), dtype)
            inputs = standardize(features, *scaling)
        for step, batch in zip(span, run.deal(span, len(labels)), strict=True):
            own = inputs.take(batch, axis=0), labels[batch]
            run.advance(
                step, gradient_sum(run.weights, run.layers, *own, run.clip_norm)[0]
            )
    return run.state


def _take_leg(
    drawn: DataFrame, run: "PrivateRun", leg: Sequence[range], dtype: np.dtype
) -> np.ndarray:
    """The state of ``run`` after a task has taken it through a leg."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            state = _train_segment(
                run, leg, pa.Table.from_batches(batches).combine_chunks(), dtype
            )
            yield pa.record_batch({"state": from_matrix(state)})

    reached = drawn.repartition(1).mapInArrow(walk, "state array<double>").toArrow()
    return (
        to_matrix(reached["state"])
        if reached
        else _train_segment(run, leg, None, dtype)
    )


def train_run(examples: DataFrame, run: "PrivateRun", dtype: np.dtype) -> None:
    """Take a run through all its steps on its own laid-out ``examples``, and book it the time."""
    clock = time.perf_counter()
    for first in range(1, run.steps + 1, run.steps_per_epoch):
        legs = _split_epoch(run, range(first, first + run.steps_per_epoch))
        with runtime.cached(
            _sample_spans(examples, run, list(itertools.chain(*legs)))
        ) as drawn:
            for leg in legs:
                state = _take_leg(
                    drawn.filter(f"span BETWEEN {leg[0][0]} AND {leg[-1][0]}"),
                    run,
                    leg,
                    dtype,
                )
                elapsed = time.perf_counter() - clock
                clock += elapsed
                run.arrive(leg[-1][-1], *state, elapsed)

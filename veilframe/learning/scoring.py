"""Batch scoring of every model on all examples in its dataset: predictions, accuracy and clipped gradients.

Models are identified by their ``keys``, which include ``dataset``. If they are small enough, they are broadcast to
avoid a shuffle join. Otherwise, models and examples are split into bounded blocks that are co-located by a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe import runtime
from veilframe.arrow import append_columns, repeat_row, split_by_key, to_matrix
from veilframe.functions.literals import to_ddl
from veilframe.learning.blocks import MODEL_COLUMNS, hash_to_block
from veilframe.learning.network import (
    class_scores,
    cross_entropy,
    gradient_sum,
    softmax,
    standardize,
)

TILE_EXAMPLES = 4096

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class _Scorer:
    """Defines the computation for one model on one batch of examples.

    ``kernel`` takes the model's weights and layers, the standardized inputs and their source rows. It returns the
    columns in ``schema``, with one row per example if ``per_example`` is true.
    """

    kernel: Callable[[np.ndarray, list[int], np.ndarray, pa.RecordBatch], Columns]
    schema: str
    per_example: bool = False
    double_precision: bool = True

    def _per_model(
        self, examples: pa.RecordBatch, models: pa.RecordBatch
    ) -> Iterator[Columns]:
        features = to_matrix(examples["features"])
        scaling = None
        inputs = None
        for i, model in enumerate(
            models.select(["layers", "centre", "gain"]).to_pylist()
        ):
            if scaling != (model["centre"], model["gain"]):
                scaling = model["centre"], model["gain"]
                inputs = standardize(
                    features.astype(float) if self.double_precision else features,
                    *scaling,
                )
            yield self.kernel(
                models["weights"][i].values.to_numpy(),
                model["layers"],
                inputs,
                examples,
            )

    def _named(
        self, model_key: pa.RecordBatch, examples: pa.RecordBatch, columns: Columns
    ) -> pa.RecordBatch:
        if self.per_example:
            columns = {"example_id": examples["example_id"].to_numpy(), **columns}
        return append_columns(
            repeat_row(model_key, 0, len(next(iter(columns.values())))), columns
        )

    def apply(
        self, examples: pa.RecordBatch, models: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield one result batch per model. The examples and models must belong to the same dataset."""
        model_keys = models.drop_columns(list(MODEL_COLUMNS))
        for i, columns in enumerate(self._per_model(examples, models)):
            yield self._named(model_keys.slice(i, 1), examples, columns)


class _PartialAggregator(_Scorer):
    """Sums the results of models with the same key on the map side, so each task emits only partial sums."""

    def apply(
        self, examples: pa.RecordBatch, models: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield one result batch per group of models."""
        model_keys = models.drop_columns(list(MODEL_COLUMNS))
        groups = defaultdict(list)
        for i, model_key in enumerate(model_keys.to_pylist()):
            groups[tuple(model_key.values())].append(i)
        for indices in groups.values():
            sums = defaultdict(int)
            for columns in self._per_model(examples, models.take(indices)):
                for name, values in columns.items():
                    sums[name] += values
            yield self._named(model_keys.slice(indices[0], 1), examples, sums)


def _group_by_dataset(rows: pa.RecordBatch) -> dict[str, pa.RecordBatch]:
    names = pc.dictionary_encode(rows["dataset"])
    codes = names.indices.to_numpy()
    group_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return {
        name: rows.take(indices)
        for name, indices in zip(names.dictionary.to_pylist(), group_indices)
    }


def _score_with_broadcast(
    examples: DataFrame, models: DataFrame, scorer: _Scorer, schema: str
) -> DataFrame:
    model_batches = models.toArrow().combine_chunks().to_batches()
    broadcast_models = examples.sparkSession.sparkContext.broadcast(
        _group_by_dataset(model_batches[0]) if model_batches else {}
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dataset, rows in _group_by_dataset(batch).items():
                if dataset in broadcast_models.value:
                    yield from scorer.apply(rows, broadcast_models.value[dataset])

    return runtime.repartition_if_underpartitioned(examples, "example_id").mapInArrow(
        score_partition, schema
    )


def _score_by_tile(
    examples: DataFrame, models: DataFrame, scorer: _Scorer, schema: str
) -> DataFrame:
    """Score each tile (a model block paired with an example block). Models sort first so examples can be streamed."""
    tile_keys = ["dataset", "example_block", "model_block"]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, model_batches = None, []
        for rows in (
            group
            for batch in batches
            for group in split_by_key(batch, [*tile_keys, "is_example"])
        ):
            if current_tile != (tile := rows.select(tile_keys).slice(0, 1).to_pylist()):
                current_tile, model_batches = tile, []
            if rows["is_example"][0].as_py():
                for model_batch in model_batches:
                    yield from scorer.apply(
                        pa.RecordBatch.from_struct_array(rows["example"]), model_batch
                    )
            else:
                model_batches.append(pa.RecordBatch.from_struct_array(rows["model"]))

    model_blocks = F.ceil(
        F.sum(runtime.estimate_row_bytes(models)) / runtime.BROADCAST_BYTES
    ).alias("model_blocks")
    example_blocks = F.ceil(F.count("*") / TILE_EXAMPLES).alias("example_blocks")
    block_counts = runtime.broadcast_if_small(
        examples.groupBy("dataset")
        .agg(example_blocks)
        .join(models.groupBy("dataset").agg(model_blocks), "dataset")
    )
    tiled_examples = examples.join(block_counts, "dataset").select(
        "dataset",
        hash_to_block(F.col("example_id"), "example_blocks").alias("example_block"),
        F.expr("explode(sequence(0, model_blocks - 1)) AS model_block"),
        F.struct(*examples.columns).alias("example"),
    )
    tiled_models = models.join(block_counts, "dataset").select(
        "dataset",
        F.expr("explode(sequence(0, example_blocks - 1)) AS example_block"),
        hash_to_block(F.struct(*models.columns), "model_blocks").alias("model_block"),
        F.struct(*models.columns).alias("model"),
    )
    union_df = tiled_examples.unionByName(tiled_models, allowMissingColumns=True)
    union_df = union_df.withColumn("is_example", F.col("model").isNull())
    return (
        runtime.spread(union_df, *tile_keys)
        .sortWithinPartitions(*tile_keys, "is_example")
        .mapInArrow(score_partition, schema)
    )


def _score(
    examples: DataFrame, models: DataFrame, keys: Sequence[str], scorer: _Scorer
) -> DataFrame:
    key_ddls = (
        [to_ddl(models, keys), to_ddl(examples, ["example_id"])]
        if scorer.per_example
        else [to_ddl(models, keys)]
    )
    models = models.select(*keys, *MODEL_COLUMNS)
    examples = examples.select(
        "dataset", "example_id", "features", *([] if scorer.per_example else ["label"])
    )
    strategy = (
        _score_with_broadcast if runtime.fits_broadcast(models) else _score_by_tile
    )
    return strategy(examples, models, scorer, ", ".join([*key_ddls, scorer.schema]))


def predict(
    examples: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    *,
    probabilities: bool = False,
) -> DataFrame:
    """Return the ``predicted`` class (lowest on ties) and optionally ``probs`` for each model and ``example_id``."""

    def kernel(
        weights: np.ndarray, layers: list[int], inputs: np.ndarray, _: pa.RecordBatch
    ) -> Columns:
        scores = class_scores(weights, layers, inputs)
        predictions = {"predicted": scores.argmax(axis=0).astype(np.int32)}
        return (
            {"probs": softmax(scores).T, **predictions}
            if probabilities
            else predictions
        )

    schema = "probs array<double>, predicted int" if probabilities else "predicted int"
    return _score(examples, models, keys, _Scorer(kernel, schema, per_example=True))


def count_votes(
    examples: DataFrame, models: DataFrame, keys: Sequence[str], classes: int
) -> DataFrame:
    """Count the ``votes`` for each class, per ensemble (identified by ``keys``) and ``example_id``.

    Each row of ``models`` casts one vote, for the class that :func:`predict` returns. Votes are pre-aggregated within
    each task to avoid materializing one row per vote.
    """
    one_hot = np.eye(classes, dtype=np.int32)

    def kernel(
        weights: np.ndarray, layers: list[int], inputs: np.ndarray, _: pa.RecordBatch
    ) -> Columns:
        return {"votes": one_hot[class_scores(weights, layers, inputs).argmax(axis=0)]}

    totals_sql = ", ".join(f"int(sum(votes[{label}]))" for label in range(classes))
    partial_counts = _score(
        examples,
        models,
        keys,
        _PartialAggregator(kernel, "votes array<int>", per_example=True),
    )
    return partial_counts.groupBy(*keys, "example_id").agg(
        F.expr(f"array({totals_sql}) AS votes")
    )


def evaluate(examples: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``scored`` example count, ``accuracy`` and mean ``loss`` for each model whose dataset has examples."""

    def kernel(
        weights: np.ndarray, layers: list[int], inputs: np.ndarray, rows: pa.RecordBatch
    ) -> Columns:
        scores = class_scores(weights, layers, inputs)
        labels = rows["label"].to_numpy()
        return {
            "scored": np.array([len(labels)]),
            "correct": (scores.argmax(axis=0) == labels).sum(keepdims=True),
            "loss": cross_entropy(scores, labels).sum(keepdims=True, dtype=float),
        }

    scorer = _Scorer(
        kernel, "scored bigint, correct bigint, loss double", double_precision=False
    )
    return (
        _score(examples, models, keys, scorer)
        .groupBy(*keys)
        .agg(
            F.expr("sum(scored) AS scored"),
            F.expr("sum(correct) / sum(scored) AS accuracy"),
            F.expr("sum(loss) / sum(scored) AS loss"),
        )
    )


def sum_clipped_gradients(
    examples: DataFrame, models: DataFrame, keys: Sequence[str], clip_norm: float
) -> DataFrame:
    """Return the exact ``total`` of the clipped per-example gradients for each model and weight ``position``.

    Each row also includes the model's input ``width`` and the counts of ``examples`` and ``clipped`` gradients.
    """

    def kernel(
        weights: np.ndarray, layers: list[int], inputs: np.ndarray, rows: pa.RecordBatch
    ) -> Columns:
        total, num_clipped = gradient_sum(
            weights, layers, inputs, rows["label"].to_numpy(), clip_norm
        )
        counts = {"width": layers[0], "examples": len(inputs), "clipped": num_clipped}
        return {name: np.array([count]) for name, count in counts.items()} | {
            "total": total[None]
        }

    scorer = _Scorer(
        kernel, "width bigint, examples bigint, clipped bigint, total array<double>"
    )
    return (
        _score(examples, models, keys, scorer)
        .select(
            *keys,
            "width",
            "examples",
            "clipped",
            F.posexplode("total").alias("position", "total"),
        )
        .groupBy(*keys, "width", "position")
        .agg(*[F.sum(name).alias(name) for name in ("examples", "clipped", "total")])
    )

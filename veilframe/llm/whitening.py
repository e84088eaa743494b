"""PCA whitening of embeddings: centre them, project them onto their principal axes, and scale to unit variance.

The covariance matrix is never formed, since squaring loses precision in low-variance directions. Instead, each task
reduces its centred rows to the R factor of a QR decomposition, and the factors are merged by tree reduction (TSQR). The
result has the same singular values as the full centred matrix, and :mod:`veilframe.llm.bidiagonal` computes them. The
vectors themselves are never shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe import runtime
from veilframe.arrow import from_matrix, to_matrix
from veilframe.functions.literals import quoted
from veilframe.llm.bidiagonal import (
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)
from veilframe.sources.store import publish, read_published
from veilframe.validation import require_positive

# Rounding error can give a zero-variance direction this standard deviation, relative to the vectors' magnitude.
_ROUNDING_TOLERANCE = 1e-14
_MODEL_SCHEMA = "count long, sums array<double>, variances array<double>, directions array<array<double>>"


def select_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (cast to doubles) for rows whose vector is non-empty and entirely finite."""
    vectors = df.select(
        quoted(id_col), F.col(quoted(vector_col)).cast("array<double>")
    ).toDF("vec_id", "embedding")
    # This also drops NaN and null entries: NaN sorts above infinity, and array_contains returns null
    # when there is no match and the array contains a null.
    infinity = "double('infinity')"
    return vectors.filter(
        f"array_max(embedding) < {infinity} AND NOT array_contains(embedding, -{infinity})"
    )


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors with per-dimension ``sums``.

    ``variances`` holds all eigenvalues of the population covariance (divisor ``count``) in descending order.
    ``directions`` has one column per component: a unit vector whose largest-magnitude entry is positive, or zeros for a
    zero-variance component.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances[: self.directions.shape[1]] / (self.variances.sum() or 1)

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened components of each row."""
        stddevs = np.sqrt(self.variances[: self.directions.shape[1]])
        return (vectors - self.sums / self.count) @ (
            self.directions / np.where(stddevs > 0, stddevs, 1)
        )

    def column(self, vector: Column | str) -> Column:
        """Apply :meth:`transform` to a column of vectors, which must match the model's input dimension."""

        def transform(vectors: pa.Array) -> pa.Array:
            return from_matrix(self.transform(to_matrix(vectors)))

        return F.arrow_udf(transform, "array<double>")(vector)

    def fitting(self, vectors: DataFrame) -> DataFrame:
        """Filter the output of :func:`select_valid_vectors` to vectors that match the model's input dimension."""
        return vectors.filter(F.size("embedding") == len(self.sums))

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically overwrite the model at ``path``, so that later jobs can whiten into the same space."""
        row = (
            self.count,
            self.sums.tolist(),
            self.variances.tolist(),
            self.directions.T.tolist(),
        )
        publish(runtime.create_local_table(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a bit-exact copy of the model last saved at ``path``."""
        count, *arrays = read_published(spark, path, _MODEL_SCHEMA).first()
        sums, variances, directions = map(np.array, arrays)
        return cls(
            count,
            sums,
            variances,
            directions.reshape(len(directions), len(sums)).T.copy(),
        )


def _incremental_qr(blocks: Iterable[np.ndarray], dim: int) -> np.ndarray:
    """Return the square R factor of the QR decomposition of the vertically stacked ``blocks``."""
    r_factor = np.zeros((dim, dim))
    for block in blocks:
        r_factor = np.linalg.qr(np.vstack([r_factor, block.reshape(-1, dim)]), mode="r")
    return r_factor


def _distributed_qr(
    vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], dim: int
) -> np.ndarray:
    """Run :func:`_incremental_qr` over all vectors, after ``prepare`` maps them to rows of length ``dim``.

    Each task and the driver receive at most as many R factors as fit in the broadcast size limit, with a minimum
    fan-in of two.
    """

    def factorize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factor = _incremental_qr(
            (
                prepare(to_matrix(batch["embedding"]))
                for batch in batches
                if batch.num_rows
            ),
            dim,
        )
        yield pa.record_batch({"triangle": from_matrix(r_factor.reshape(1, -1))})

    def merge_r_factors(group: pa.Table) -> pa.Table:
        r_factor = _incremental_qr(
            to_matrix(group.sort_by("part")["triangle"]), dim
        ).reshape(1, -1)
        return pa.table(
            {
                "part": [group["part"][0].as_py() // fan_in],
                "triangle": from_matrix(r_factor),
            }
        )

    fan_in = max(runtime.BROADCAST_BYTES // (8 * dim * dim), 2)
    df = vectors.select("embedding")
    factors = df.mapInArrow(factorize_partition, "triangle array<double>").selectExpr(
        "bigint(spark_partition_id()) AS part", "*"
    )
    num_factors = df.rdd.getNumPartitions()
    while num_factors > fan_in:
        by_parent = factors.withColumn("parent", F.expr(f"part div {fan_in}")).groupBy(
            "parent"
        )
        factors = by_parent.applyInArrow(
            merge_r_factors, "part long, triangle array<double>"
        )
        num_factors = math.ceil(num_factors / fan_in)
    return to_matrix(merge_r_factors(factors.toArrow())["triangle"]).reshape(dim, dim)


def fit_whitening(
    df: DataFrame, components: int, *, vector_col: str = "embedding"
) -> Whitening:
    """Fit the top ``components`` principal components, capped at the input dimension, on all valid vectors.

    Vectors that are null, empty or contain a null or non-finite entry are excluded. Only vectors of the most common
    length are used, with ties going to the greater length. Rows are not deduplicated. Components of equal variance get
    an arbitrary orthonormal basis, and input without valid vectors produces a zero-dimensional model.
    """
    require_positive(components=components)
    vectors = select_valid_vectors(df, vector_col, vector_col)
    modal_dim_stats = (
        vectors.select(F.size("embedding").alias("width"), F.posexplode("embedding"))
        .groupBy("width", "pos")
        .agg(F.count("*").alias("n"), F.sum("col").alias("total"))
        .groupBy("n", "width")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "total")))["total"])
        .orderBy(F.desc("n"), F.desc("width"))
        .first()
    )
    if not modal_dim_stats:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    count, dim, sums = modal_dim_stats
    mean = np.array(sums) / count
    r_factor = _distributed_qr(
        vectors.filter(F.size("embedding") == dim), lambda block: block - mean, dim
    )

    scale = np.abs(r_factor).max() or 1.0
    diagonal, superdiagonal, basis = bidiagonalize(r_factor / scale)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    variances = eigenvalues * (scale**2 / count)
    variances[variances <= _ROUNDING_TOLERANCE**2 * (variances.sum() + mean @ mean)] = 0
    directions = np.zeros((dim, min(components, dim)))
    rank = np.count_nonzero(variances[:components])
    directions[:, :rank] = basis @ right_singular_vectors(
        diagonal, superdiagonal, eigenvalues[:rank]
    )
    signs = np.where(directions.max(axis=0) < -directions.min(axis=0), -1, 1)
    return Whitening(count, np.array(sums), variances, directions * signs)


def whiten(
    df: DataFrame,
    model: Whitening,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``whitened`` for each valid vector matching the model's input dimension.

    Zero-variance components are 0. Rows with a null or duplicate id are whitened normally, other columns are ignored,
    and empty input returns no rows.
    """
    return model.fitting(select_valid_vectors(df, id_col, vector_col)).withColumn(
        "whitened", model.column("embedding")
    )


def identity_error(
    df: DataFrame, model: Whitening, *, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    The error is near 0 on the training data and measures drift on other data. Zero-variance components are excluded.
    """
    rank = np.count_nonzero(model.explained)
    if not rank:
        return 0.0

    def whiten_with_intercept(block: np.ndarray) -> np.ndarray:
        """Whiten and prepend a column of ones, so that QR centres the other columns and yields the row count."""
        return np.column_stack([np.ones(len(block)), model.transform(block)[:, :rank]])

    r_factor = _distributed_qr(
        model.fitting(select_valid_vectors(df, vector_col, vector_col)),
        whiten_with_intercept,
        rank + 1,
    )
    covariance = r_factor[1:, 1:].T @ r_factor[1:, 1:] / max(r_factor[0, 0] ** 2, 1)
    return float(np.abs(covariance - np.eye(rank)).max())

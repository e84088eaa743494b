"""Cache of cost curves, which can be computed once and shared because they depend on the noise but not the votes."""

from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from veilframe import runtime
from veilframe.accounting.renyi import ORDERS, validate_orders
from veilframe.accounting.vote_bounds import CostCurves
from veilframe.arrow import append_columns, to_matrix


class CostCurveCache:
    """Cache of :class:`CostCurves` at ``orders``, keyed by sigma and class count. Misses are computed on demand."""

    def __init__(
        self, orders: Sequence[float] = ORDERS, landmarks: Broadcast | None = None
    ) -> None:
        self.orders = np.array(validate_orders(orders))
        self._landmarks = landmarks

    @classmethod
    def of(cls, params_df: DataFrame) -> Self:
        """Precompute curves for the distinct ``sigma`` and ``classes`` in ``params_df``, up to the broadcast limit."""
        orders = np.array(ORDERS)

        def compute_landmarks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                rows = [
                    CostCurves(**params, orders=orders).landmarks.ravel()
                    for params in batch.to_pylist()
                ]
                yield append_columns(batch, {"landmarks": np.array(rows)})

        max_entries = max(runtime.BROADCAST_BYTES // (4 * orders.nbytes), 0)
        keys_df = runtime.spread(
            params_df.select("sigma", "classes").distinct().limit(max_entries), "sigma"
        )
        table = keys_df.mapInArrow(
            compute_landmarks, "sigma double, classes int, landmarks array<double>"
        ).toArrow()
        keys = zip(table["sigma"].to_pylist(), table["classes"].to_pylist())
        landmarks = (
            dict(zip(keys, to_matrix(table["landmarks"]).reshape(len(table), 4, -1)))
            if table
            else {}
        )
        return cls(orders, params_df.sparkSession.sparkContext.broadcast(landmarks))

    def curves(self, sigma: float, num_classes: int, orders: np.ndarray) -> CostCurves:
        """Return the cost curves for a subset of the cache's ``orders``."""
        cached = (
            self._landmarks.value.get((sigma, num_classes)) if self._landmarks else None
        )
        landmarks = (
            None if cached is None else cached[:, np.searchsorted(self.orders, orders)]
        )
        return CostCurves(sigma, num_classes, orders, landmarks)

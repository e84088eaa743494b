"""Rényi differential privacy (RDP) orders, and conversion of an RDP curve to epsilon (Mironov 2017).

A curve is a table with one row per ``rdp_order`` and its cost ``rdp``. Separate releases compose additively per order.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import number_sql
from veilframe.validation import require_delta

DELTA = 1e-5

# 226 orders: [2, 20) by 0.5, [20, 40) by 0.2, [40, 75) by 0.5, and 20 log-spaced from 75 to 200.
ORDERS = (
    *(i / 2 for i in range(4, 40)),
    *(i / 5 for i in range(100, 200)),
    *(i / 2 for i in range(80, 150)),
    *np.geomspace(75, 200, 20).tolist(),
)


def validate_orders(orders: Sequence[float]) -> list[float]:
    """Check that the orders are finite and greater than 1, and return them as sorted, deduplicated floats."""
    if not len(orders) or not all(1 < order < math.inf for order in orders):
        raise ValueError(f"Rényi orders must be finite and above 1, got {orders}")
    return sorted(set(map(float, orders)))


def epsilon_sql(rdp: str, delta: float, order: str = "rdp_order") -> str:
    """Build the SQL expression that converts the RDP cost ``rdp`` at ``order`` to epsilon at ``delta``."""
    require_delta(delta)
    return f"({rdp} + {number_sql(math.log(1 / delta))} / ({order} - 1))"


def epsilon_candidate(
    delta: float, rdp: str = "rdp", order: str = "rdp_order"
) -> Column:
    """Return a struct of ``epsilon`` and ``best_order`` that sorts by epsilon, breaking ties by the smallest order."""
    return F.expr(
        f"struct({epsilon_sql(rdp, delta, order)} AS epsilon, {order} AS best_order)"
    )


def best_epsilon(
    curves: DataFrame, keys: Sequence[str], delta: float = DELTA
) -> DataFrame:
    """Return the minimum ``epsilon`` of each curve, grouped by ``keys``, and the ``best_order`` that attains it."""
    return (
        curves.groupBy(*keys)
        .agg(F.min(epsilon_candidate(delta)).alias("best"))
        .select(*keys, "best.*")
    )

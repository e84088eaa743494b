"""Data-independent privacy cost of Gaussian noisy max: each query costs order / sigma^2 regardless of the votes."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.accounting.renyi import DELTA, ORDERS, epsilon_sql
from veilframe.functions.literals import array_sql
from veilframe.functions.scores import count_below_sql
from veilframe.validation import require_delta


def _with_best_order(
    df: DataFrame,
    value_sql: str,
    crossover: Callable[[float, float], float],
    delta: float,
) -> DataFrame:
    """Add the optimal RDP order as ``best_order``.

    An order improves on the previous one when ``value_sql`` is below ``crossover(previous, order) * ln(1/delta)``.
    """
    require_delta(delta)
    negated_thresholds = array_sql(
        crossover(*pair) * math.log(delta) for pair in pairwise(ORDERS)
    )
    order_idx = count_below_sql(negated_thresholds, f"-double({value_sql})")
    return df.withColumn("best_order", F.expr(f"get({array_sql(ORDERS)}, {order_idx})"))


def with_epsilon(
    df: DataFrame,
    precision: str = "queries / (sigma * sigma)",
    delta: float = DELTA,
    name: str = "epsilon",
) -> DataFrame:
    """Add epsilon and its ``best_order``. ``precision`` is SQL for the sum of 1 / sigma^2 over all queries."""
    best_order_df = _with_best_order(
        df, precision, lambda a, b: 1 / ((a - 1) * (b - 1)), delta
    )
    return best_order_df.withColumn(
        name, F.expr(epsilon_sql(f"best_order * ({precision})", delta, "best_order"))
    )


def with_needed_sigma(df: DataFrame, delta: float = DELTA) -> DataFrame:
    """Add the minimum ``needed_sigma`` that keeps ``queries`` within ``target_eps``, and its ``best_order``.

    Both are computed in closed form. ``needed_sigma`` is null if no noise level can meet the target.
    """
    best_order_df = _with_best_order(
        df, "target_eps", lambda a, b: (a + b - 1) / ((a - 1) * (b - 1)), delta
    )
    rdp_budget = f"(target_eps - {epsilon_sql('0', delta, 'best_order')})"
    return best_order_df.withColumn(
        "needed_sigma",
        F.expr(
            f"if({rdp_budget} > 0, sqrt(queries * best_order / {rdp_budget}), NULL)"
        ),
    )

"""Privacy composition over a ledger of charges, each with a ``curve`` of Rényi costs by order.

A missing cost is never treated as zero: an order is used for an account only if all of its charges include that order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.accounting.renyi import DELTA, epsilon_candidate


def explode_valid_entries(charges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each charge's curve into one row of ``keys``, ``rdp_order`` and ``rdp`` per valid entry.

    An entry is valid if its order is finite and above 1, and its cost is finite and non-negative. Entries are
    deduplicated by order, keeping the largest cost. Every charge, even one without a curve, also produces a sentinel
    row with a null order.
    """
    infinity = "double('infinity')"
    prev_entry = "get(entries, position - 1)"
    is_valid = f"entry.rdp_order > 1 AND entry.rdp >= 0 AND greatest(entry.rdp_order, entry.rdp) < {infinity}"
    # Entries are sorted by order and cost, descending, and NaN sorts above infinity.
    is_duplicate = f"coalesce({prev_entry}.rdp_order = entry.rdp_order AND {prev_entry}.rdp < {infinity}, false)"
    return (
        charges_df.selectExpr(
            *keys,
            "concat(array(NULL), coalesce(sort_array(curve, false), array())) AS entries",
        )
        .selectExpr("*", "posexplode(entries) AS (position, entry)")
        .filter(f"position = 0 OR {is_valid} AND NOT {is_duplicate}")
        .select(*keys, "entry.*")
    )


def totals_by_order(charges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``charges`` and sum ``rdp`` per ``keys`` and ``rdp_order`` over :func:`explode_valid_entries`."""
    aggregates = F.count("*").alias("charges"), F.sum("rdp").alias("rdp")
    return (
        explode_valid_entries(charges_df, keys)
        .groupBy(*keys, "rdp_order")
        .agg(*aggregates)
    )


def compute_balances(
    totals_df: DataFrame, keys: Sequence[str], delta: float = DELTA
) -> DataFrame:
    """Compute ``charges``, ``common_orders``, ``epsilon`` and ``best_order`` from :func:`totals_by_order`.

    Common orders have the same charge count as the null sentinel order, which has the maximum count. Grouping by that
    count finds them without a window over an account's orders, whose number is unbounded.
    """
    best_candidate = F.min(
        F.when(F.col("rdp_order").isNotNull(), epsilon_candidate(delta))
    )
    return (
        totals_df.groupBy(*keys, "charges")
        .agg(
            F.count("rdp_order").cast("int").alias("common_orders"),
            best_candidate.alias("best"),
        )
        .groupBy(*keys)
        .agg(
            F.max(
                F.struct("charges", "common_orders", "best.epsilon", "best.best_order")
            ).alias("balance")
        )
        .select(*keys, "balance.*")
    )


def compute_running_balances(
    totals_df: DataFrame, keys: Sequence[str], period_col: str, delta: float = DELTA
) -> DataFrame:
    """Apply :func:`compute_balances` to the running totals per ``keys``, up to and including each period."""
    running_window = Window.partitionBy(*keys, "rdp_order").orderBy(period_col)
    cumulative_df = totals_df.withColumns(
        {name: F.sum(name).over(running_window) for name in ("charges", "rdp")}
    )
    return compute_balances(cumulative_df, [*keys, period_col], delta)

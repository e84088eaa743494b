"""Sensitivity of a data-dependent RDP cost to vote changes, and the resulting cost of publishing it.

A data-dependent epsilon is itself private. It may be published only with noise scaled to its smooth sensitivity
(Nissim, Raskhodnikova and Smith 2007): the maximum over all distances of the distance-discounted local sensitivity.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.accounting import labellings
from veilframe.accounting.curve_table import CostCurveCache
from veilframe.accounting.labellings import Columns, map_blocks, with_trials
from veilframe.accounting.renyi import (
    DELTA,
    ORDERS,
    best_epsilon,
    validate_orders,
    epsilon_sql,
)
from veilframe.accounting.vote_bounds import (
    CostCurves,
    Histograms,
    is_data_dependent,
    log_flip_bound,
    query_costs,
)
from veilframe.arrow import append_columns, split_by_key, to_matrix
from veilframe.functions.literals import to_ddl, number_sql
from veilframe.functions.scores import vote_total
from veilframe.operators.joins import salted_join
from veilframe.runtime import spread

# Local sensitivity at distance d is discounted by exp(-SMOOTHING * d / order). The analysis needs a value below 1/2.
SMOOTHING = 0.49
SMOOTHING_COST = SMOOTHING - math.log(1 - 2 * SMOOTHING) / 2


def discount_sensitivity(sensitivity: str, order: str = "rdp_order") -> Column:
    """Discount a local ``sensitivity`` by its ``distance``. The maximum over distances is the smooth sensitivity."""
    return F.expr(f"{sensitivity} * exp(distance * {number_sql(-SMOOTHING)} / {order})")


def publication_cost_sql(sensitivity: str) -> str:
    """Build SQL for the RDP cost at ``rdp_order`` of publishing with Gaussian noise scaled to smooth ``sensitivity``.

    Uses Theorem 23 of Papernot et al. 2018, with the noise scale that minimizes the cost plus two standard deviations
    of the noise.
    """
    noise_cost_sql = f"cbrt(rdp_order * exp({number_sql(2 * SMOOTHING)} / rdp_order) * {sensitivity} * {sensitivity})"
    return f"({noise_cost_sql} + {number_sql(SMOOTHING_COST)} / (rdp_order - 1))"


def query_sensitivities(
    queries: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    orders: Sequence[float],
    *,
    smooth: bool = False,
) -> DataFrame:
    """Compute local sensitivity ``by_distance``, starting at distance 0, for each query and ``rdp_order``.

    If ``smooth`` is set, return ``smooth_sensitivity`` instead. Queries are repartitioned by ``id_cols`` and sorted
    within partitions, so duplicate histograms land in the same chunk and are evaluated once. ``keys`` identify a
    query's labelling, whose maximum vote total limits the distance.
    """
    order_grid = np.array(validate_orders(orders))
    passthrough_cols = [*id_cols, *keys]
    chunk_rows = 2 * labellings.BLOCK_HISTOGRAMS
    output_col, data_type = (
        ("smooth_sensitivity", "double") if smooth else ("by_distance", "array<double>")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in split_by_key(batch, ["sigma", "teachers"], chunk_rows)
        ):
            sigma = chunk["sigma"][0].as_py()
            num_teachers = chunk["teachers"][0].as_py()
            unique_votes, inverse = np.unique(
                to_matrix(chunk["votes"]), axis=0, return_inverse=True
            )
            curves = CostCurves(sigma, unique_votes.shape[1], order_grid)
            for order, bounds in zip(
                order_grid, curves.sensitivities(Histograms(unique_votes), num_teachers)
            ):
                values = (
                    (bounds * np.exp(-SMOOTHING / order * np.arange(num_teachers))).max(
                        axis=1
                    )
                    if smooth
                    else bounds
                )
                yield append_columns(
                    chunk.select(passthrough_cols),
                    {
                        "rdp_order": np.full(len(inverse), order),
                        output_col: values[inverse],
                    },
                )

    ensembles = queries.groupBy(*keys).agg(
        F.count("*").alias("n"), F.max(vote_total("votes")).alias("teachers")
    )
    sorted_votes = salted_join(queries, ensembles, keys, spread_by=id_cols).select(
        *passthrough_cols,
        "sigma",
        "teachers",
        F.sort_array("votes", asc=False).alias("votes"),
    )
    schema = f"{to_ddl(queries, passthrough_cols)}, rdp_order double, {output_col} {data_type}"
    return (
        spread(sorted_votes, *id_cols)
        .sortWithinPartitions("sigma", "teachers", "votes")
        .mapInArrow(process_partition, schema)
    )


def smooth_sensitivity(
    blocks: DataFrame, keys: Sequence[str], *, skip_independent: bool = False
) -> DataFrame:
    """Compute the ``smooth_sensitivity`` of each labelling's total cost at each order in its blocks' ``orders`` column.

    Local sensitivities are summed over the queries before discounting. With ``skip_independent``, queries are
    skipped at orders where their cost is data-independent.
    """

    def compute_block_sensitivities(histograms: Histograms, block: dict) -> Columns:
        sigma = block["sigma"]
        num_teachers = block["teachers"]
        num_classes = histograms.ranked.shape[1]
        orders = np.sort(block["orders"])
        if skip_independent:
            orders = orders[is_data_dependent(sigma, num_teachers, num_classes, orders)]
        if not len(orders):
            return {}
        by_order = CostCurves(sigma, num_classes, orders).total_sensitivities(
            histograms, num_teachers
        )
        return {"rdp_order": orders, "by_distance": np.stack(list(by_order))}

    return (
        map_blocks(
            blocks,
            keys,
            "rdp_order double, by_distance array<double>",
            compute_block_sensitivities,
        )
        .select(
            *keys,
            "rdp_order",
            F.posexplode("by_distance").alias("distance", "sensitivity"),
        )
        .groupBy(*keys, "rdp_order", "distance")
        .agg(F.sum("sensitivity").alias("sensitivity"))
        .groupBy(*keys, "rdp_order")
        .agg(F.max(discount_sensitivity("sensitivity")).alias("smooth_sensitivity"))
    )


def _publication_cost_or_zero_sql(sensitivity: str) -> str:
    return f"if({sensitivity} > 0, {publication_cost_sql(sensitivity)}, 0)"


def _sum_sensitivity_bounds(
    histograms: Histograms, sigma: float, num_teachers: int, cache: CostCurveCache
) -> np.ndarray:
    """Return a block's RDP cost and the lower and upper bounds on its smooth sensitivity contribution, per order.

    The upper bound assumes that every query is at the steepest step of its cost curve. The lower bound is the
    discounted sum at a single distance, half the ensemble size, over the queries that reach that step within it.
    """
    sorted_votes = histograms.ranked
    query_counts = histograms.copies
    orders = cache.orders
    max_step = np.zeros(len(orders))
    dependent_mask = is_data_dependent(
        sigma, num_teachers, sorted_votes.shape[1], orders
    )
    if dependent_mask.any():
        max_step[dependent_mask] = cache.curves(
            sigma, sorted_votes.shape[1], orders[dependent_mask]
        ).steepest_step
    distance = min(num_teachers // 2 + 1, num_teachers - 1)
    reaches_max_step = (
        np.maximum(
            sorted_votes[:, 1:].sum(axis=1),
            (sorted_votes[:, 0] - sorted_votes[:, 1]) // 2,
        )
        < distance
    )
    rdp = query_counts @ query_costs(log_flip_bound(sorted_votes, sigma), sigma, orders)
    lower_bound = (
        query_counts
        @ reaches_max_step
        * max_step
        * np.exp(-SMOOTHING * distance / orders)
    )
    return np.array([rdp, lower_bound, query_counts.sum() * max_step])


def _sum_local_sensitivities(
    histograms: Histograms,
    sigma: float,
    num_teachers: int,
    cache: CostCurveCache,
    orders: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's RDP cost and its summed local sensitivities by distance, per order."""
    sorted_votes = histograms.ranked
    sensitivities = np.zeros((len(orders), num_teachers))
    dependent_mask = is_data_dependent(
        sigma, num_teachers, sorted_votes.shape[1], orders
    )
    if dependent_mask.any():
        curves = cache.curves(sigma, sorted_votes.shape[1], orders[dependent_mask])
        sensitivities[dependent_mask] = list(
            curves.total_sensitivities(histograms, num_teachers)
        )
    return (
        histograms.copies
        @ query_costs(log_flip_bound(sorted_votes, sigma), sigma, orders),
        sensitivities,
    )


def _max_discounted_sensitivity(
    by_distance: np.ndarray, orders: np.ndarray
) -> np.ndarray:
    return (
        by_distance
        * np.exp(-SMOOTHING * np.arange(by_distance.shape[1]) / orders[:, None])
    ).max(axis=1)


class InMemoryLabelling:
    """A labelling whose ``blocks`` fit in a single task and can be aggregated without a shuffle."""

    def __init__(
        self,
        blocks: Sequence[Histograms],
        teachers: int,
        delta: float,
        cache: CostCurveCache,
    ) -> None:
        self._blocks = blocks
        self._teachers = teachers
        self._delta = delta
        self._table = cache
        self.orders = cache.orders

    def _epsilons(
        self, rdp: np.ndarray, sensitivity: np.ndarray, orders: np.ndarray
    ) -> np.ndarray:
        publication_cost = np.cbrt(
            orders * np.exp(2 * SMOOTHING / orders) * sensitivity**2
        ) + SMOOTHING_COST / (orders - 1)
        return (
            rdp
            + np.where(sensitivity > 0, publication_cost, 0)
            + math.log(1 / self._delta) / (orders - 1)
        )

    def bracket(self, sigma: float) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on epsilon at each of the ``orders``, like :func:`epsilon_bounds_by_order`."""
        rdp, lower_bound, upper_bound = sum(
            _sum_sensitivity_bounds(block, sigma, self._teachers, self._table)
            for block in self._blocks
        )
        return self._epsilons(rdp, lower_bound, self.orders), self._epsilons(
            rdp, upper_bound, self.orders
        )

    def epsilon(self, sigma: float, orders: np.ndarray) -> float:
        """Return the minimum exact epsilon over the given ``orders``, like :func:`exact_smooth_epsilon`."""
        partial_sums = (
            _sum_local_sensitivities(block, sigma, self._teachers, self._table, orders)
            for block in self._blocks
        )
        rdp, by_distance = map(sum, zip(*partial_sums))
        return float(
            self._epsilons(
                rdp, _max_discounted_sensitivity(by_distance, orders), orders
            ).min()
        )


def epsilon_bounds_by_order(
    blocks: DataFrame, account_keys: Sequence[str], delta: float, cache: CostCurveCache
) -> DataFrame:
    """Bound epsilon (``at_least``, ``at_most``) per account and ``rdp_order``, without enumerating vote changes."""

    def compute_block_bounds(histograms: Histograms, block: dict) -> Columns:
        rdp, lower_bound, upper_bound = _sum_sensitivity_bounds(
            histograms, block["sigma"], block["teachers"], cache
        )
        return {
            "rdp_order": cache.orders,
            "rdp": rdp,
            "least": lower_bound,
            "most": upper_bound,
        }

    def aggregate_bound(bound_col: str) -> Column:
        return F.expr(
            epsilon_sql(
                f"sum(rdp) + {_publication_cost_or_zero_sql(f'sum({bound_col})')}",
                delta,
            )
        ).alias(f"at_{bound_col}")

    block_bounds = map_blocks(
        blocks,
        account_keys,
        "rdp_order double, rdp double, least double, most double",
        compute_block_bounds,
    )
    return block_bounds.groupBy(*account_keys, "rdp_order").agg(
        aggregate_bound("least"), aggregate_bound("most")
    )


def exact_smooth_epsilon(
    blocks: DataFrame,
    keys: Sequence[str],
    account_keys: Sequence[str],
    delta: float,
    cache: CostCurveCache,
) -> DataFrame:
    """Compute each account's exact ``epsilon`` and ``best_order`` over its blocks' ``orders``.

    ``account_keys`` are the labelling's ``keys`` plus any columns that distinguish its trials.
    """

    def compute_block_costs(histograms: Histograms, block: dict) -> Columns:
        orders = np.sort(block["orders"])
        rdp, sensitivities = _sum_local_sensitivities(
            histograms, block["sigma"], block["teachers"], cache, orders
        )
        if histograms.copies.sum() == block["queries"]:
            # This is the labelling's only block, so the sums are final. Emit just their discounted maximum, at distance 0.
            sensitivities = _max_discounted_sensitivity(sensitivities, orders)[:, None]
        return {"rdp_order": orders, "rdp": rdp, "by_distance": sensitivities}

    costs = (
        map_blocks(
            blocks,
            account_keys,
            "rdp_order double, rdp double, by_distance array<double>",
            compute_block_costs,
        )
        .select(
            *account_keys,
            "rdp_order",
            "rdp",
            F.posexplode("by_distance").alias("distance", "sensitivity"),
        )
        .groupBy(*account_keys, "rdp_order", "distance")
        .agg(F.sum("rdp").alias("rdp"), F.sum("sensitivity").alias("sensitivity"))
        .repartition(*keys)
        .groupBy(*account_keys, "rdp_order")
        .agg(
            F.max("rdp").alias("rdp"),
            F.max(discount_sensitivity("sensitivity")).alias("smooth"),
        )
    )
    return best_epsilon(
        costs.withColumn(
            "rdp", F.expr(f"rdp + {_publication_cost_or_zero_sql('smooth')}")
        ),
        account_keys,
        delta,
    )


def smooth_epsilon(
    blocks: DataFrame,
    keys: Sequence[str],
    delta: float = DELTA,
    orders: Sequence[float] = ORDERS,
) -> DataFrame:
    """Compute each labelling's ``epsilon`` and ``best_order``, including the publication cost but without noise.

    Smooth sensitivity is by far the most expensive step, so a cheap first pass bounds epsilon at each order, and the
    second pass evaluates only the orders that could still be optimal.
    """
    cache = CostCurveCache(orders)
    candidate_orders = (
        epsilon_bounds_by_order(blocks, keys, delta, cache)
        .withColumn("at_most", F.min("at_most").over(Window.partitionBy(*keys)))
        .filter("at_least <= at_most")
        .groupBy(*keys)
        .agg(F.collect_list("rdp_order").alias("orders"))
    )
    return exact_smooth_epsilon(
        with_trials(blocks, candidate_orders, keys), keys, keys, delta, cache
    )

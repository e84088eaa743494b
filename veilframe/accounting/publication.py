"""Compute a publishable epsilon for each labelling.

The worst-case epsilon is a guarantee and costs no privacy budget to publish. The data-dependent epsilon can be much
lower, but publishing it requires noise and consumes budget. The choice between the two, the order and the noise scale
must not depend on the private votes, so they are planned on synthetic votes built from public parameters: the query
count, the teacher count and sigma.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.accounting import worst_case
from veilframe.accounting.labellings import Columns, map_blocks, with_trials
from veilframe.accounting.renyi import DELTA, ORDERS, epsilon_sql
from veilframe.accounting.smoothing import SMOOTHING, SMOOTHING_COST, smooth_sensitivity
from veilframe.accounting.vote_bounds import Histograms, log_flip_bound, query_costs
from veilframe.functions.literals import number_array, number_sql
from veilframe.functions.noise import gaussian_sql, key_sql
from veilframe.operators.joins import join_null_safe
from veilframe.runtime import checkpoint, spread

_PLANNING_ORDERS = (*ORDERS[:36], *ORDERS[36::10])

# Gaussian noise of ``multiplier`` times the smooth sensitivity costs this term / multiplier^2, plus a constant.
_NOISE_COST_SQL = f"(rdp_order * exp({number_sql(2 * SMOOTHING)} / rdp_order))"
_PUBLICATION_COST_SQL = f"({_NOISE_COST_SQL} / (multiplier * multiplier) + {number_sql(SMOOTHING_COST)} / (rdp_order - 1))"


def _compute_costs(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``rdp`` and ``smooth_sensitivity`` at each of the blocks' ``orders`` where the cost is data-dependent."""

    def compute_block_rdp(histograms: Histograms, block: dict) -> Columns:
        orders = np.sort(block["orders"])
        log_q = log_flip_bound(histograms.ranked, block["sigma"])
        return {
            "rdp_order": orders,
            "rdp": histograms.copies @ query_costs(log_q, block["sigma"], orders),
        }

    order_keys = [*keys, "rdp_order"]
    costs = (
        map_blocks(blocks, keys, "rdp_order double, rdp double", compute_block_rdp)
        .groupBy(*order_keys)
        .agg(F.sum("rdp"))
    )
    return join_null_safe(
        costs.toDF(*order_keys, "rdp"),
        smooth_sensitivity(blocks, keys, skip_independent=True),
        order_keys,
    )


def _plan_publication(
    public_params: DataFrame, keys: Sequence[str], agreement: float, delta: float
) -> DataFrame:
    """Choose the ``rdp_order`` and ``multiplier`` that minimize ``planned``: epsilon plus two noise standard deviations."""
    top_count_sql = f"int(ceil(teachers * {number_sql(float(agreement))}))"
    votes_sql = f"concat(array({top_count_sql}, int(teachers) - {top_count_sql}), array_repeat(0, classes - 2))"
    synthetic_blocks = spread(public_params).selectExpr(
        "*", f"array(struct({votes_sql} AS votes, copies)) AS tallies"
    )
    planned_sql = epsilon_sql(
        f"rdp + {_PUBLICATION_COST_SQL} + 2 * multiplier * smooth_sensitivity", delta
    )
    return (
        _compute_costs(
            synthetic_blocks.withColumn("orders", number_array(_PLANNING_ORDERS)), keys
        )
        .filter("smooth_sensitivity > 0")
        .withColumn(
            "multiplier", F.expr(f"cbrt({_NOISE_COST_SQL} / smooth_sensitivity)")
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                f"min(struct({planned_sql} AS planned, rdp_order, multiplier)) AS plan"
            )
        )
        .select(*keys, "plan.*")
    )


def publishable_epsilon(
    blocks: DataFrame,
    keys: Sequence[str],
    agreement: float,
    delta: float = DELTA,
    seed: str | None = None,
) -> DataFrame:
    """Return ``worst_case_epsilon``, the ``epsilon`` to publish and an ``is_estimate`` flag for each labelling.

    In the synthetic votes, a fraction ``agreement`` of the teachers vote for one class and the rest for a second. If
    even these votes would not improve on the worst case, the worst case is returned with zero ``publication_cost``.
    Otherwise the result is the actual epsilon at ``rdp_order`` plus the publication cost and noise. That is an estimate
    rather than a guarantee, since the noise can have either sign. It is clamped between the zero-cost epsilon and the
    worst case before the publication cost is added.
    """
    if not 0.5 <= agreement <= 1:
        raise ValueError(f"the agreement must lie between 0.5 and 1, got {agreement}")
    num_queries = F.sum(
        F.expr("aggregate(tallies, 0L, (total, tally) -> total + tally.copies)")
    ).alias("copies")
    num_classes = F.max(F.expr("size(tallies[0].votes)")).alias("classes")
    public_params = checkpoint(
        blocks.groupBy(*keys, "teachers", "sigma").agg(num_queries, num_classes)
    )
    worst_cases = (
        public_params.groupBy(*keys)
        .agg(F.expr("sum(copies / (sigma * sigma)) AS precision"))
        .transform(worst_case.with_epsilon, "precision", delta, "worst_case_epsilon")
    )
    plans = join_null_safe(
        _plan_publication(public_params, keys, agreement, delta), worst_cases, keys
    ).filter("planned < worst_case_epsilon")
    plans = checkpoint(
        plans.select(*keys, "multiplier", F.array("rdp_order").alias("orders"))
    )
    actual_costs = _compute_costs(
        with_trials(blocks, plans, keys), [*keys, "multiplier"]
    )

    noise_sql = f"multiplier * smooth_sensitivity * {gaussian_sql(key_sql(seed, ('epsilon', agreement, delta), *keys))}"
    estimate_sql = f"least({epsilon_sql(f'greatest(rdp + {noise_sql}, 0)', delta)}, worst_case_epsilon) + {_PUBLICATION_COST_SQL}"
    return join_null_safe(worst_cases, actual_costs, keys, "left").selectExpr(
        *keys,
        "worst_case_epsilon",
        f"coalesce({estimate_sql}, worst_case_epsilon) AS epsilon",
        "multiplier IS NOT NULL AS is_estimate",
        "coalesce(rdp_order, best_order) AS rdp_order",
        f"coalesce({_PUBLICATION_COST_SQL}, 0) AS publication_cost",
    )

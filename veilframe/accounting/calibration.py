"""Calibrate vote noise so that a labelling's data-dependent epsilon, including the cost of its release, meets a target.

Epsilon is not monotonic in sigma. Low noise does not flip a vote with a large margin and so has a low privacy cost,
and the curve often peaks before its decreasing tail. The search therefore finds the last downward crossing of the
target, so that larger sigmas also stay within budget. A sigma chosen this way depends on the private votes.

All searches use the strategy in :mod:`veilframe.accounting.noise_search` and share one cost curve cache. The size of a
labelling determines only where its blocks are aggregated: within a task, or by Spark in one pass per set of trials.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.accounting import labellings, smoothing, worst_case
from veilframe.accounting.curve_table import CostCurveCache
from veilframe.accounting.labellings import histograms_of
from veilframe.accounting.noise_search import (
    PAST_PEAK_FACTOR,
    SEARCH_TYPE,
    SIGMA_PRECISION,
    Search,
    Trial,
    lattice_sigma,
)
from veilframe.accounting.renyi import DELTA, ORDERS
from veilframe.accounting.smoothing import InMemoryLabelling
from veilframe.functions.literals import explode_grid, number_array, number_sql
from veilframe.functions.normal_tail import inverse_log_erfc
from veilframe.operators.joins import join_null_safe
from veilframe.runtime import checkpoint, hint_by_size, spread
from veilframe.validation import require_positive

# Default lower bound of the sigma search.
MIN_SIGMA = 1.0
# Maximum query count for which a labelling's blocks are processed in a single task.
TASK_QUERIES = 4096

# For a trial guaranteed to fail, estimate epsilon from the orders whose lower bound is within this factor of the best.
_NEAR_BEST_RATIO = 1.05
# Cost curves are precomputed up to a sigma of 1,024 and computed on demand above that.
_TABULATED_SIGMAS = [lattice_sigma(point) for point in range(1, 1101)]


def _ceil_to_hundredths(sigma: Column) -> Column:
    return F.ceil(sigma * 100) / 100


def _data_independent_sigma() -> Column:
    """Return a sigma at or above which all votes from a block's ensemble incur the worst-case cost.

    The data-dependent bound requires q < 1/e, and unanimous votes minimize q. Adding classes only increases q, so the
    largest tabulated class count is also used for all larger counts.
    """
    other_class_counts = np.arange(1, 101)
    sigma_per_teacher = number_array(
        1 / (2 * inverse_log_erfc(np.log(2 / other_class_counts) - 1))
    )
    return (
        F.col("teachers")
        * sigma_per_teacher[
            F.expr(f"least(size(tallies[0].votes) - 1, {len(other_class_counts)}) - 1")
        ]
    )


def _find_lower_bounds(
    curve: DataFrame, keys: Sequence[str], targets: Sequence[float], tail_only: bool
) -> DataFrame:
    """Find the last curve point per labelling and target where epsilon exceeds the target even before the release cost.

    With ``tail_only``, points where epsilon increases also qualify.
    """
    is_excluded = F.col("epsilon") > F.col("target_eps")
    if tail_only:
        curve = curve.withColumn(
            "previous",
            F.lag("epsilon").over(Window.partitionBy(*keys).orderBy("sigma")),
        )
        is_excluded |= F.col("epsilon") > F.col("previous")
    lower_bound = F.max(F.when(is_excluded, F.struct("sigma", "epsilon"))).alias(
        "on_curve"
    )
    return (
        curve.withColumn("target_eps", explode_grid(targets))
        .groupBy(*keys, "target_eps")
        .agg(lower_bound)
    )


def _init_searches(
    blocks: DataFrame,
    keys: Sequence[str],
    targets: Sequence[float],
    delta: float,
    bounds_df: DataFrame,
    least: float,
) -> DataFrame:
    """Initialize one search per labelling and target, with a ``best`` sigma that meets the target for any votes.

    The solution is usually near or below the worst-case sigma. A lower bound where the curve already exceeds the
    target is recorded as ``failed`` and is not re-evaluated.
    """
    aggregates = F.max("queries").alias("queries"), F.expr(
        "max(size(tallies[0].votes)) AS classes"
    )
    return (
        blocks.groupBy(*keys)
        .agg(
            *aggregates,
            F.max(_ceil_to_hundredths(_data_independent_sigma())).alias("independent"),
        )
        .withColumn("target_eps", explode_grid(targets))
        .transform(worst_case.with_needed_sigma, delta)
        .withColumn("worst_case_sigma", _ceil_to_hundredths(F.col("needed_sigma")))
        .transform(join_null_safe, bounds_df, [*keys, "target_eps"], "left")
        .withColumn(
            "floor",
            F.greatest(
                "on_curve.sigma", F.least("worst_case_sigma", F.lit(float(least)))
            ),
        )
        .selectExpr(
            "*",
            "coalesce(worst_case_sigma < independent, false) AS data_dependent",
            "if(worst_case_sigma < independent, independent, worst_case_sigma) AS safe",
            "greatest(floor, worst_case_sigma) AS usual",
            "if(on_curve.sigma = floor AND on_curve.epsilon > target_eps, on_curve, NULL) AS failed",
        )
        .transform(worst_case.with_epsilon, "queries / (safe * safe)", delta)
        .withColumn("best", F.expr("struct(safe AS sigma, epsilon)"))
    )


def _precompute_curves(searches_df: DataFrame) -> CostCurveCache:
    """Precompute cost curves for lattice sigmas from the searches' lowest floor to their largest initial trial."""
    max_sigma_sql = f"max(search.usual) * {PAST_PEAK_FACTOR} * (1 + {SIGMA_PRECISION}) + 0.01 AS high"
    sigmas = F.filter(
        number_array(_TABULATED_SIGMAS),
        lambda sigma: sigma.between(F.col("low"), F.col("high")),
    )
    ranges_df = searches_df.groupBy("classes").agg(
        F.min("search.floor").alias("low"), F.expr(max_sigma_sql)
    )
    return CostCurveCache.of(ranges_df.withColumn("sigma", F.explode(sigmas)))


def _select_candidate_trials(bounds_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the trials that could become a bracket endpoint, with the RDP ``orders`` to evaluate for each.

    A search never goes below a sigma guaranteed to fail, nor stops just above one guaranteed to pass. The selected
    orders give the exact epsilon for a passing trial and an estimate for a failing one.
    """
    search_window = Window.partitionBy(*keys, "target_eps")
    meets_target = F.expr("at_most <= target_eps")
    cutoff = f"least(at_most, greatest(target_eps, {_NEAR_BEST_RATIO} * at_least))"
    return (
        bounds_df.repartition(*keys)
        .groupBy(*keys, "target_eps", "sigma")
        .agg(
            *(
                F.min(bound_col).alias(bound_col)
                for bound_col in ("at_least", "at_most")
            ),
            F.expr("collect_list(struct(rdp_order, at_least AS hope)) AS bounds"),
        )
        .withColumn(
            "failing",
            F.max(F.expr("if(at_least > target_eps, sigma, 0)")).over(search_window),
        )
        .withColumn(
            "outdone",
            meets_target
            & F.lag(meets_target, default=False).over(search_window.orderBy("sigma")),
        )
        .filter("sigma >= failing AND NOT outdone")
        .selectExpr(
            *keys,
            "target_eps",
            "sigma",
            f"filter(bounds, bound -> bound.hope <= {cutoff}).rdp_order orders",
        )
    )


def _try_sigmas(
    blocks: DataFrame,
    trials: DataFrame,
    count: int,
    keys: Sequence[str],
    delta: float,
    table: CostCurveCache,
) -> DataFrame:
    """Prune the ``count`` trials, evaluate the rest, and collect their sigma and epsilon into ``tried`` per search."""
    search_keys = [*keys, "target_eps"]
    size_bytes = count * 16 * len(ORDERS)
    trial_blocks_df = labellings.with_trials(blocks, trials, keys, size_bytes)
    candidates_df = _select_candidate_trials(
        smoothing.epsilon_bounds_by_order(
            trial_blocks_df, [*search_keys, "sigma"], delta, table
        ),
        keys,
    )
    candidate_blocks_df = labellings.with_trials(
        blocks, candidates_df, keys, size_bytes
    )
    epsilons_df = smoothing.exact_smooth_epsilon(
        candidate_blocks_df, keys, [*search_keys, "sigma"], delta, table
    )
    return hint_by_size(
        epsilons_df.groupBy(*search_keys).agg(
            F.expr("collect_list(struct(sigma, epsilon)) AS tried")
        ),
        size_bytes,
    )


def _advance_searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        searches = Search.read(batch)
        for search, results in zip(searches, batch["tried"].to_pylist()):
            if search.trials or not search.passes:
                search.advance([Trial(**trial) for trial in results or ()])
        yield Search.write(searches, batch.drop_columns(["tried"]))


def _search_across_tasks(
    blocks: DataFrame,
    searches_df: DataFrame,
    keys: Sequence[str],
    delta: float,
    table: CostCurveCache,
) -> DataFrame:
    """Run the searches to completion, evaluating the trials of all active searches in each pass over the blocks."""
    if searches_df.isEmpty():
        return searches_df
    search_keys = [*keys, "target_eps"]
    schema = searches_df.schema
    searches_df = checkpoint(
        searches_df.selectExpr("*", "array() AS tried").mapInArrow(
            _advance_searches, schema
        )
    )
    while num_trials := (
        trials_df := searches_df.select(
            *search_keys, F.explode("search.trials").alias("sigma")
        )
    ).count():
        results_df = _try_sigmas(blocks, trials_df, num_trials, keys, delta, table)
        searches_df = checkpoint(
            join_null_safe(searches_df, results_df, search_keys, "left").mapInArrow(
                _advance_searches, schema
            )
        )
    return searches_df


def _find_bracketing_trials(
    labelling: InMemoryLabelling, search: Search
) -> list[Trial]:
    """Return the largest failing trial and the next one, or the first if none fails. No others affect the bracket."""
    get_bounds = cache(labelling.bracket)

    @cache
    def evaluate_trial(sigma: float) -> Trial:
        lower_bounds, upper_bounds = get_bounds(sigma)
        cutoff = min(
            upper_bounds.min(),
            max(search.target, _NEAR_BEST_RATIO * lower_bounds.min()),
        )
        return Trial(
            sigma, labelling.epsilon(sigma, labelling.orders[lower_bounds <= cutoff])
        )

    for index, sigma in reversed(list(enumerate(search.trials))):
        if (
            get_bounds(sigma)[1].min() > search.target
            and evaluate_trial(sigma).epsilon > search.target
        ):
            return list(map(evaluate_trial, search.trials[index : index + 2]))
    return [evaluate_trial(search.trials[0])]


def _search_within_tasks(
    blocks: DataFrame,
    searches_df: DataFrame,
    keys: Sequence[str],
    delta: float,
    table: CostCurveCache,
) -> DataFrame:
    """Run the searches to completion in one stage, processing each labelling within a single task.

    A labelling's sensitivity computations are reused across its targets.
    """

    def run_searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_blocks = labelling = None
        for batch in batches:
            searches = Search.read(batch)
            for search, search_blocks, num_teachers in zip(
                searches, batch["blocks"], batch["teachers"].to_pylist()
            ):
                if search_blocks != cached_blocks:
                    histograms = list(
                        map(histograms_of, (cached_blocks := search_blocks).values)
                    )
                    labelling = InMemoryLabelling(
                        histograms, num_teachers, delta, table
                    )
                search.advance()
                while search.trials:
                    search.advance(_find_bracketing_trials(labelling, search))
            yield Search.write(searches, batch.drop_columns(["blocks", "teachers"]))

    sorted_blocks = F.expr(
        "sort_array(collect_list(struct(block, tallies))).tallies AS blocks"
    )
    grouped_searches_df = searches_df.groupBy(*keys).agg(
        F.collect_list(F.struct(*searches_df.columns)).alias("searches")
    )
    grouped_blocks_df = blocks.groupBy(*keys).agg(
        F.max("teachers").alias("teachers"), sorted_blocks
    )
    input_df = spread(join_null_safe(grouped_blocks_df, grouped_searches_df, keys))
    return checkpoint(
        input_df.selectExpr("inline(searches)", "blocks", "teachers").mapInArrow(
            run_searches, searches_df.schema
        )
    )


def calibrate(
    blocks: DataFrame,
    keys: Sequence[str],
    targets: Sequence[float],
    delta: float = DELTA,
    *,
    tolerance: float = 0.1,
    least_sigma: float = MIN_SIGMA,
    tail_only: bool = False,
    curve: DataFrame | None = None,
) -> DataFrame:
    """Find a ``sigma``, to two decimals, per labelling and ``target_eps`` whose ``achieved_eps`` is at most the target.

    If ``worst_case_sigma`` is so large that the votes cannot affect the cost, it is returned directly. Otherwise the
    result is ``data_dependent`` and is found by searching over ``blocks``. The ``status`` column reports the outcome:

    * ``met``: epsilon is within ``tolerance`` of the target, or sigma is within 1% of a failing sigma.
    * ``at_floor``: even the minimum allowed sigma leaves budget unspent. That minimum is ``least_sigma`` or, with
      ``tail_only``, the peak of the curve.
    * ``unattainable``: no sigma meets the target, and sigma and epsilon are null.

    ``curve`` is an optional precomputed result of :func:`labellings.epsilon_by_sigma`.
    """
    require_positive(target=min(targets), tolerance=tolerance, least_sigma=least_sigma)
    targets = sorted(set(map(float, targets)))
    if curve is None:
        max_target_df = worst_case.with_needed_sigma(
            blocks.withColumn("target_eps", F.lit(targets[-1])), delta
        )
        search_blocks_df = max_target_df.filter(
            F.col("needed_sigma") < _data_independent_sigma()
        ).select(*blocks.columns)
        curve = labellings.epsilon_by_sigma(search_blocks_df, keys, delta=delta)

    initial_df = _init_searches(
        blocks,
        keys,
        targets,
        delta,
        _find_lower_bounds(curve, keys, targets, tail_only),
        least_sigma,
    )
    search_sql = f"CAST((target_eps, {number_sql(tolerance)}, floor, usual, failed, best, 0, array()) AS {SEARCH_TYPE})"
    base_cols = [*keys, "target_eps", "queries"]
    metadata_cols = ["worst_case_sigma", "data_dependent"]
    searches_df = checkpoint(
        initial_df.selectExpr(
            *base_cols, *metadata_cols, "classes", f"{search_sql} AS search"
        )
    )
    dependent_df = searches_df.filter("data_dependent")
    is_small = F.col("queries") <= TASK_QUERIES
    curve_cache = _precompute_curves(dependent_df)
    small_df = _search_within_tasks(
        blocks.filter(is_small), dependent_df.filter(is_small), keys, delta, curve_cache
    )
    large_df = _search_across_tasks(
        blocks.filter(~is_small),
        dependent_df.filter(~is_small),
        keys,
        delta,
        curve_cache,
    )

    status_sql = """CASE WHEN search.best.sigma IS NULL THEN 'unattainable'
        WHEN data_dependent AND search.failed IS NULL AND target_eps - search.best.epsilon > search.tolerance
        THEN 'at_floor' ELSE 'met' END AS status"""
    completed_df = (
        searches_df.filter("NOT data_dependent").union(small_df).union(large_df)
    )
    return completed_df.selectExpr(
        *base_cols,
        "search.best.sigma",
        "search.best.epsilon AS achieved_eps",
        *metadata_cols,
        status_sql,
    )

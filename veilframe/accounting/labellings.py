"""Data-dependent privacy accounting for labellings produced by Gaussian noisy max.

Queries with the same sorted votes have the same cost, so they are deduplicated and counted first. The distinct
histograms of a labelling are then hashed into blocks of bounded size, which distributes a large labelling across the
cluster. Each block produces partial sums, which Spark aggregates per labelling.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe import runtime
from veilframe.accounting.renyi import (
    DELTA,
    ORDERS,
    best_epsilon,
    validate_orders,
    epsilon_sql,
)
from veilframe.accounting.vote_bounds import (
    Histograms,
    log_flip_bound,
    query_costs,
    unanimous_histogram,
)
from veilframe.arrow import append_columns, repeat_row, to_matrix
from veilframe.functions.literals import to_ddl
from veilframe.functions.scores import vote_total
from veilframe.operators.joins import salted_join, join_null_safe
from veilframe.runtime import checkpoint, spread
from veilframe.validation import require_delta, require_positive

BLOCK_HISTOGRAMS = 512
PROBE_INTERVAL = 8

# 82 noise levels: 5 to 29 by 1, 30 to 78 by 2, 80 to 155 by 5, and 160 to 310 by 10.
SIGMA_GRID = tuple(
    map(
        float,
        (*range(5, 30), *range(30, 80, 2), *range(80, 160, 5), *range(160, 320, 10)),
    )
)

Columns = dict[str, np.ndarray]


def build_vote_blocks(queries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group the ``votes`` of each labelling, identified by ``keys``, into blocks of distinct histograms.

    Each block contains ``tallies`` (sorted ``votes`` and their count, ``copies``) and its labelling's number of
    ``queries`` and ``teachers`` (the maximum vote total). If the queries have a ``sigma`` column, each block has a
    single sigma. The blocks are repartitioned evenly across the cluster.
    """
    group_cols = [column for column in queries.columns if column in {*keys, "sigma"}]
    sorted_votes = F.sort_array("votes", asc=False).alias("votes")
    histograms_df = checkpoint(
        queries.groupBy(*group_cols, sorted_votes).agg(F.count("*").alias("copies"))
    )
    labelling_stats_df = histograms_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum("copies").alias("queries"),
        F.max(vote_total("votes")).alias("teachers"),
    )
    return checkpoint(
        salted_join(histograms_df, labelling_stats_df, keys)
        .withColumn(
            "block", F.expr(f"pmod(xxhash64(votes), ceil(n / {BLOCK_HISTOGRAMS}))")
        )
        .groupBy(*group_cols, "queries", "teachers", "block")
        .agg(F.expr("sort_array(collect_list(struct(votes, copies))) AS tallies"))
        .transform(spread)
    )


def histograms_of(tallies: pa.ListScalar) -> Histograms:
    """Convert one block's ``tallies`` to NumPy arrays."""
    votes, counts = tallies.values.flatten()
    return Histograms(to_matrix(votes), counts.to_numpy().astype(float))


def map_blocks(
    blocks: DataFrame,
    keep: Sequence[str],
    schema: str,
    func: Callable[[Histograms, dict], Columns],
) -> DataFrame:
    """Apply ``func(histograms, other_columns)`` to each block without a shuffle.

    ``func`` returns the columns in ``schema``, which are appended to the block's ``keep`` columns, or no columns to
    skip the block. A block with a ``trials`` array is transferred and preprocessed once, then evaluated once per trial
    with the trial's fields passed as columns.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_tallies = histograms = None
        for batch in batches:
            passthrough = batch.select(keep)
            for index, block in enumerate(batch.drop_columns(["tallies"]).to_pylist()):
                if batch["tallies"][index] != cached_tallies:
                    histograms = histograms_of(
                        cached_tallies := batch["tallies"][index]
                    )
                if columns := func(histograms, block):
                    yield append_columns(
                        repeat_row(
                            passthrough, index, len(next(iter(columns.values())))
                        ),
                        columns,
                    )

    input_df = (
        blocks.selectExpr("* EXCEPT (trials)", "inline(trials)")
        if "trials" in blocks.columns
        else blocks
    )
    return input_df.mapInArrow(process_batches, f"{to_ddl(input_df, keep)}, {schema}")


def with_trials(
    blocks: DataFrame, trials: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Join each labelling's few ``trials`` onto its blocks as an array, dropping block columns with the same names.

    The size of the trials is estimated unless ``size`` gives an upper bound in bytes. If they are too large to
    broadcast, the shuffle join co-locates each labelling's blocks, so the result is repartitioned.
    """
    trial_cols = trials.drop(*keys).columns
    grouped_trials_df = trials.groupBy(*keys).agg(
        F.collect_list(F.struct(*trial_cols)).alias("trials")
    )
    if size is None:
        size = runtime.estimate_size_bytes(
            grouped_trials_df := checkpoint(grouped_trials_df)
        )
    joined_df = join_null_safe(
        blocks.drop("trials", *trial_cols),
        runtime.hint_by_size(grouped_trials_df, size),
        keys,
    )
    return (
        joined_df
        if size <= runtime.BROADCAST_BYTES
        else spread(joined_df, *keys, "block")
    )


def data_dependent_epsilon(
    blocks: DataFrame,
    keys: Sequence[str],
    delta: float = DELTA,
    orders: Sequence[float] = ORDERS,
) -> DataFrame:
    """Compute each labelling's data-dependent ``epsilon`` and ``best_order`` using its queries' recorded sigmas."""
    order_grid = np.array(validate_orders(orders))

    def compute_block_rdp(histograms: Histograms, block: dict) -> Columns:
        log_q = log_flip_bound(histograms.ranked, block["sigma"])
        return {
            "rdp_order": order_grid,
            "rdp": histograms.copies @ query_costs(log_q, block["sigma"], order_grid),
        }

    partial_sums_df = map_blocks(
        blocks, keys, "rdp_order double, rdp double", compute_block_rdp
    )
    return best_epsilon(
        partial_sums_df.groupBy(*keys, "rdp_order").agg(F.sum("rdp").alias("rdp")),
        keys,
        delta,
    )


def epsilon_by_sigma(
    blocks: DataFrame,
    keys: Sequence[str],
    sigmas: Sequence[float] = SIGMA_GRID,
    delta: float = DELTA,
    orders: Sequence[float] = ORDERS,
) -> DataFrame:
    """Compute the data-dependent ``epsilon`` per labelling and trial ``sigma``, as if every query used that sigma.

    Costs increase with the RDP order, and the cost of a query in another block lies between the unanimous-vote cost
    and the worst case. By probing every few orders, a block can therefore prune most of the others as unable to give
    the minimum. The minimum is taken over the orders that no block has pruned, and is exact.
    """
    require_positive(sigma=min(sigmas))
    require_delta(delta)
    order_grid = np.array(validate_orders(orders))
    probe_orders = order_grid[::PROBE_INTERVAL]
    delta_term = math.log(1 / delta) / (order_grid - 1)

    def compute_block_rdp(histograms: Histograms, block: dict) -> Columns:
        sorted_votes = histograms.ranked
        counts = histograms.copies
        num_other_queries = block["queries"] - counts.sum()
        rows = []
        votes_with_unanimous = np.vstack(
            [
                sorted_votes,
                unanimous_histogram(block["teachers"], sorted_votes.shape[1]),
            ]
        )
        for sigma in set(sigmas):
            log_q = log_flip_bound(votes_with_unanimous, sigma)
            costs = query_costs(log_q, sigma, probe_orders)
            block_rdp = counts @ costs[:-1]
            upper_bound = (
                block_rdp
                + num_other_queries * probe_orders / sigma**2
                + delta_term[::PROBE_INTERVAL]
            ).min() * (1 + 1e-12)
            lower_bounds = (block_rdp + num_other_queries * costs[-1]).repeat(
                PROBE_INTERVAL
            )[: len(order_grid)] + delta_term
            candidate_orders = order_grid[lower_bounds <= upper_bound]
            rows.append(
                np.broadcast_arrays(
                    sigma,
                    candidate_orders,
                    counts.sum(),
                    counts @ query_costs(log_q[:-1], sigma, candidate_orders),
                )
            )
        return dict(zip(["sigma", "rdp_order", "covered", "rdp"], np.hstack(rows)))

    return (
        map_blocks(
            blocks,
            [*keys, "queries"],
            "sigma double, rdp_order double, covered double, rdp double",
            compute_block_rdp,
        )
        .groupBy(*keys, "queries", "sigma", "rdp_order")
        .agg(F.sum("covered").alias("covered"), F.sum("rdp").alias("rdp"))
        .filter("covered = queries")
        .groupBy(*keys, "sigma")
        .agg(F.min(F.expr(epsilon_sql("rdp", delta))).alias("epsilon"))
    )

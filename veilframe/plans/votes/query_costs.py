"""Per-query privacy costs and their sensitivity to the private votes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilframe.accounting import labellings, query_costs, smoothing, threshold
from veilframe.accounting.renyi import validate_orders
from veilframe.functions.literals import number_array, number_sql
from veilframe.functions.scores import argmax, margin
from veilframe.plans.votes.labels import read_saved_votes
from veilframe.sources.tables import read_table

LABELLING_KEYS = ["labelling_id"]
REPORTED_ORDERS = (2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
CONSENSUS_THRESHOLD = 0.7

# Lower bound on reported values, so that no answer appears to have zero privacy cost.
MIN_REPORTED_VALUE = 1e-9


def _clip_to_min_reported(column: str) -> Column:
    return F.greatest(column, F.lit(MIN_REPORTED_VALUE)).alias(column)


def gnmax_flip_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``log_q``, the log of an upper bound on the probability that noise flips each query's plurality class.

    All of a query's data-dependent costs are derived from this value.
    """
    queries = query_costs.with_gaussian_flip_bound(
        read_saved_votes(spark, tables, "sigma", "votes")
    )
    return queries.select(
        "query_id",
        argmax("votes").alias("winner"),
        margin("votes").alias("margin"),
        "log_q",
    )


def gnmax_query_cost(
    spark: SparkSession, tables: str, *, orders: tuple[float, ...] = REPORTED_ORDERS
) -> DataFrame:
    """Compute each query's data-dependent and worst-case cost under Gaussian noise at several Rényi orders.

    Use it to identify the low-consensus queries that consume the budget.
    """
    queries = query_costs.with_gaussian_flip_bound(
        read_saved_votes(spark, tables, "sigma", "votes")
    )
    costs = query_costs.with_gaussian_cost(queries, orders)
    return costs.select(
        "query_id", "rdp_order", _clip_to_min_reported("rdp"), "worst_case"
    )


def lnmax_query_cost(
    spark: SparkSession, tables: str, *, orders: tuple[float, ...] = REPORTED_ORDERS
) -> DataFrame:
    """Compute the RDP cost that each query would have under Laplace noise of the same scale.

    Compare it with :func:`gnmax_query_cost` to choose between the two noise mechanisms.
    """
    queries = query_costs.with_laplace_flip_bound(
        read_saved_votes(spark, tables, "sigma", "votes")
    )
    return query_costs.with_laplace_cost(queries, orders).select(
        "query_id", "rdp_order", "log_q", _clip_to_min_reported("rdp")
    )


def threshold_query_cost(
    spark: SparkSession,
    tables: str,
    *,
    consensus: float = CONSENSUS_THRESHOLD,
    orders: tuple[float, ...] = REPORTED_ORDERS
) -> DataFrame:
    """Compute the RDP cost and pass probability of each query's noisy consensus check.

    The check lets an ensemble abstain from queries that would be expensive to answer.
    """
    costs = threshold.with_threshold_cost(
        read_saved_votes(spark, tables, "sigma", "votes"), consensus, orders
    )
    return costs.select(
        "query_id", "rdp_order", "pass_probability", _clip_to_min_reported("rdp")
    )


def data_dependence_screen(
    spark: SparkSession, tables: str, *, consensus: float = CONSENSUS_THRESHOLD
) -> DataFrame:
    """Count the RDP orders at which an ensemble's noise is large enough to make the cost data-independent.

    If this holds at every order, the worst-case epsilon is exact and the more expensive accountants can be skipped.
    """
    return threshold.count_data_independent_orders(
        read_table(spark, tables, "saved_votes"), LABELLING_KEYS, consensus
    )


def threshold_local_sensitivity(
    spark: SparkSession,
    tables: str,
    *,
    consensus: float = CONSENSUS_THRESHOLD,
    order: float = 8.0
) -> DataFrame:
    """Compute the local and smooth sensitivity of each labelling's total consensus check cost.

    Publishing that cost requires noise proportional to the smooth sensitivity.
    """
    queries = read_saved_votes(spark, tables, *LABELLING_KEYS, "sigma", "votes")
    discounted = smoothing.discount_sensitivity("local_sensitivity", number_sql(order))
    return (
        threshold.local_sensitivity(queries, LABELLING_KEYS, consensus, order)
        .withColumn("local_sensitivity", _clip_to_min_reported("local_sensitivity"))
        .withColumn(
            "smooth_sensitivity",
            F.max(discounted).over(Window.partitionBy(*LABELLING_KEYS)),
        )
    )


def gnmax_local_sensitivity(
    spark: SparkSession, tables: str, *, orders: tuple[float, ...] = REPORTED_ORDERS
) -> DataFrame:
    """Compute the local sensitivity of each query's cost at every distance (number of changed votes).

    Each value bounds the local sensitivity of all histograms within that ``distance`` of the query's histogram.
    """
    queries = read_saved_votes(spark, tables, *LABELLING_KEYS, "sigma", "votes")
    by_distance = F.posexplode("by_distance").alias("distance", "local_sensitivity")
    bounds = smoothing.query_sensitivities(
        queries, LABELLING_KEYS, ["query_id"], orders
    )
    return bounds.select("query_id", *LABELLING_KEYS, "rdp_order", by_distance)


def smooth_sensitivity(
    spark: SparkSession, tables: str, *, orders: tuple[float, ...] = REPORTED_ORDERS
) -> DataFrame:
    """Compute the smooth sensitivity used to scale noise, per query and per labelling.

    It is the maximum over all distances of the local sensitivity times exp(-beta · distance). Labelling-level
    rows have ``scope`` 'labelling' and a null ``query_id``.
    """
    queries = read_saved_votes(spark, tables, *LABELLING_KEYS, "sigma", "votes")
    per_query = smoothing.query_sensitivities(
        queries, LABELLING_KEYS, ["query_id"], orders, smooth=True
    )
    blocks = labellings.build_vote_blocks(queries, LABELLING_KEYS).withColumn(
        "orders", number_array(validate_orders(orders))
    )
    return per_query.unionByName(
        smoothing.smooth_sensitivity(blocks, LABELLING_KEYS), allowMissingColumns=True
    ).select(
        F.expr("if(query_id IS NULL, 'labelling', 'query') AS scope"),
        *LABELLING_KEYS,
        "query_id",
        "rdp_order",
        (smoothing.SMOOTHING / F.col("rdp_order")).alias("beta"),
        "smooth_sensitivity",
    )

"""Data-dependent Rényi costs of answering one query by a noisy vote (Papernot et al. 2017 and 2018).

If q bounds the probability that noise changes the answer, a query costs at most

    ln((1 - q)·a^(order - 1) + q·b^(order - 1)) / (order - 1),

where a and b depend on the mechanism. Queries with strong consensus have a tiny q and cost far less than the worst
case. Everything is computed in log space, since q can underflow a double. The input has one row per query, with an id,
``votes`` and ``sigma``.

These costs are functions of the private votes. They are for the data owner and must not be released.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.accounting.renyi import validate_orders
from veilframe.functions.literals import explode_grid
from veilframe.functions.normal_tail import erfcx_sql


def _with_flip_bound(
    queries: DataFrame, scale_sql: str, factor_sql: str, exponent_template: str
) -> DataFrame:
    """Add ``log_q`` by summing factor * exp(-exponent) over the non-winning classes.

    ``_x`` is each class's vote gap to the winner divided by the scale. The runner-up's exponential is factored out to
    prevent underflow (log-sum-exp). Rows are exploded and regrouped rather than reduced with a higher-order array
    function, which Spark would interpret instead of using codegen.
    """
    validated_scale_sql = (
        f"if(sigma > 0, {scale_sql}, raise_error('sigma must be positive'))"
    )
    return (
        queries.selectExpr(
            "*",
            "sort_array(votes, false) AS _ranked",
            f"{validated_scale_sql} AS _scale",
        )
        .selectExpr("*", "explode(slice(_ranked, 2, size(_ranked))) AS _rival")
        .selectExpr(
            "*",
            "(_ranked[0] - _rival) / _scale AS _x",
            "(_ranked[0] - _ranked[1]) / _scale AS _nearest",
        )
        .selectExpr(
            "*",
            "2 / (2 + _x) AS _t",
            f"{exponent_template.format(x='_nearest')} AS _shift",
        )
        .groupBy(*queries.columns)
        .agg(
            F.expr(
                f"ln(sum({factor_sql} * exp(_shift - {exponent_template.format(x='_x')}))) - max(_shift) AS log_q"
            )
        )
        .withColumn("log_q", F.expr("least(log_q, log1p(-1 / size(votes)))"))
    )


def with_gaussian_flip_bound(queries: DataFrame) -> DataFrame:
    """Add ``log_q`` for Gaussian noise: q sums erfc(gap / (2·sigma)) / 2 over non-winners, capped at 1 - 1/classes."""
    return _with_flip_bound(queries, "2 * sigma", f"{erfcx_sql('_t')} / 2", "{x} * {x}")


def with_laplace_flip_bound(queries: DataFrame) -> DataFrame:
    """Add ``log_q`` for Laplace noise of scale sigma: q sums (2 + h)·exp(-h) / 4 with h = gap / sigma."""
    return _with_flip_bound(queries, "sigma", "(2 + _x) / 4", "{x}")


def with_log_tail(df: DataFrame, x: Column) -> DataFrame:
    """Add ``log_q`` = ln(erfc(|x|) / 2), the log Gaussian tail probability beyond √2·|x| standard deviations."""
    return (
        df.withColumn("_x", F.abs(x))
        .withColumn("_t", F.expr("2 / (2 + _x)"))
        .withColumn("log_q", F.expr(f"ln({erfcx_sql('_t')} / 2) - _x * _x"))
        .drop("_x", "_t")
    )


def _with_rdp_cost(
    terms: DataFrame, orders: Sequence[float], worst_case_sql: str, condition_sql: str
) -> DataFrame:
    """Compute ``worst_case`` and ``rdp`` per ``rdp_order`` from ``_log_stay`` = ln(1 - q), ``_log_a`` and ``_log_b``."""
    bound_sql = "(greatest(_stays, _flips) + log1p(exp(-abs(_stays - _flips)))) / (rdp_order - 1)"
    return (
        terms.withColumn("rdp_order", explode_grid(validate_orders(orders)))
        .selectExpr(
            "*",
            f"{worst_case_sql} AS worst_case",
            "_log_stay + (rdp_order - 1) * _log_a AS _stays",
            "log_q + (rdp_order - 1) * _log_b AS _flips",
        )
        .selectExpr(
            "*", f"least(worst_case, if({condition_sql}, {bound_sql}, NULL)) AS rdp"
        )
    )


def with_gaussian_cost(
    df: DataFrame, orders: Sequence[float], sigma: str = "sigma"
) -> DataFrame:
    """Return one row per ``rdp_order``, with the ``rdp`` cost from ``log_q`` and ``worst_case`` = order / sigma².

    The data-dependent bound is Theorem 6 of the 2018 paper, applied at the orders where its conditions hold.
    """
    terms = df.selectExpr(
        "*",
        f"{sigma} * sqrt(-log_q) AS _mu",
        f"{sigma} * {sigma} AS _variance",
        "log1p(-exp(log_q)) AS _log_stay",
    ).selectExpr(
        "*",
        "_log_stay - log1p(-exp(-(_mu - 1) * (_mu - 1) / _variance)) AS _log_a",
        "(2 * _mu + 1) / _variance AS _log_b",
        "ln(try_divide(_mu + 1, _mu - 1)) <= (2 * _mu - 1) / _variance AS _monotone",
    )
    costs = _with_rdp_cost(
        terms, orders, "rdp_order / _variance", "_monotone AND _mu > rdp_order - 1"
    )
    return costs.select(*df.columns, "rdp_order", "rdp", "worst_case")


def with_laplace_cost(df: DataFrame, orders: Sequence[float]) -> DataFrame:
    """Add costs like :func:`with_gaussian_cost`, for Laplace noisy max (pure DP with epsilon = 2 / sigma)."""
    terms = df.selectExpr(
        "*", "2 / sigma AS _log_b", "log1p(-exp(log_q)) AS _log_stay"
    ).selectExpr(
        "*",
        "_log_stay - if(log_q + _log_b < -1, log1p(-exp(log_q + _log_b)), ln(-expm1(log_q + _log_b))) AS _log_a",
        "log_q <= -_log_b - log1p(exp(-_log_b)) AS _rare",
    )
    costs = _with_rdp_cost(
        terms, orders, "least(_log_b, _log_b * _log_b * rdp_order / 2)", "_rare"
    )
    return costs.select(*df.columns, "rdp_order", "rdp", "worst_case")

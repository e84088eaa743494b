"""The noisy consensus test: a query is answered only if its top vote count plus Gaussian noise passes a threshold.

One teacher changes the top count by at most one, whereas in noisy max it changes two counts. The test therefore costs
the same as noisy max with √2 times the noise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.accounting.query_costs import (
    with_gaussian_cost,
    with_gaussian_flip_bound,
    with_log_tail,
)
from veilframe.accounting.renyi import DELTA, ORDERS, epsilon_candidate
from veilframe.accounting.vote_bounds import ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE
from veilframe.functions.scores import vote_total
from veilframe.operators.joins import salted_join
from veilframe.runtime import checkpoint, spread


def _with_threshold_test(df: DataFrame, lead: Column) -> DataFrame:
    """Add the test's ``log_q`` and ``pass_probability``, given ``lead``, the top count's signed margin over the threshold."""
    tests = df.withColumns({"lead": lead, "deviation": F.expr("sqrt(2) * sigma")})
    pass_probability = F.expr("if(lead > 0, -expm1(log_q), exp(log_q))")
    return with_log_tail(tests, F.expr("lead / deviation")).withColumn(
        "pass_probability", pass_probability
    )


def _with_consensus_test(queries: DataFrame, consensus: float) -> DataFrame:
    return _with_threshold_test(
        queries, F.array_max("votes") - vote_total("votes") * consensus
    )


def with_threshold_cost(
    queries: DataFrame, consensus: float, orders: Sequence[float]
) -> DataFrame:
    """Return one row per query and ``rdp_order`` with its ``pass_probability`` and the test's cost ``rdp``.

    The threshold is the fraction ``consensus`` of the query's total votes.
    """
    return with_gaussian_cost(
        _with_consensus_test(queries, consensus), orders, "deviation"
    )


def _compose_costs(
    tests: DataFrame, keys: Sequence[str], answer_count_sql: str, delta: float
) -> DataFrame:
    """Compose the costs of ``copies`` tests and ``answer_count_sql`` answers per histogram into an epsilon per labelling."""
    mechanisms_sql = """inline(array(
        struct(deviation AS sigma, test_log_q AS log_q, copies AS tested, 0D AS answered),
        struct(sigma, log_q, 0L AS tested, double(answers) AS answered)
    ))"""
    return (
        tests.selectExpr(
            *keys,
            "sigma",
            "votes",
            "copies",
            "deviation",
            "log_q AS test_log_q",
            f"{answer_count_sql} AS answers",
        )
        .transform(with_gaussian_flip_bound)
        .selectExpr(*keys, "votes", mechanisms_sql)
        .transform(spread, *keys, "sigma", "votes")
        .transform(with_gaussian_cost, ORDERS)
        .groupBy(*keys, "rdp_order")
        .agg(
            F.expr("sum(tested) AS tested"),
            F.expr("sum(answered) AS answered"),
            F.expr("sum((tested + answered) * rdp) AS rdp"),
        )
        .groupBy(*keys)
        .agg(F.max("tested"), F.max("answered"), F.min(epsilon_candidate(delta)))
        .toDF(*keys, "queries", "answers", "best")
        .select(*keys, "queries", "answers", "best.*")
    )


def expected_epsilon(
    queries: DataFrame, keys: Sequence[str], consensus: float, delta: float = DELTA
) -> DataFrame:
    """Compute each labelling's expected answer count and epsilon when only queries that pass the test are answered.

    Every query incurs the cost of its test, plus the noisy max cost weighted by its pass probability.
    """
    histograms = queries.groupBy(
        *keys, "sigma", F.sort_array("votes").alias("votes")
    ).agg(F.count("*").alias("copies"))
    total_costs = _compose_costs(
        _with_consensus_test(histograms, consensus),
        keys,
        "copies * pass_probability",
        delta,
    )
    return total_costs.withColumnRenamed("answers", "expected_answers")


def spent_epsilon(
    outcomes: DataFrame, keys: Sequence[str], consensus: float, delta: float = DELTA
) -> DataFrame:
    """Compute the epsilon spent per labelling: the test cost for every query, plus noisy max if it was ``answered``."""
    count_aggs = F.count("*").alias("copies"), F.count_if("answered").alias("given")
    histograms = outcomes.groupBy(
        *keys, "sigma", F.sort_array("votes").alias("votes")
    ).agg(*count_aggs)
    total_costs = _compose_costs(
        _with_consensus_test(histograms, consensus), keys, "given", delta
    )
    return total_costs.withColumn("answers", F.col("answers").cast("bigint"))


def local_sensitivity(
    queries: DataFrame, keys: Sequence[str], consensus: float, order: float
) -> DataFrame:
    """Compute the local sensitivity of each labelling's total test cost at each ``distance``, in changed votes.

    The cost depends on a query's votes only through the top count. Cost differences between adjacent counts are
    therefore computed once per ensemble size and sigma, and queries are pre-aggregated by top count before being
    exploded over the distances.
    """
    by_top_count = queries.groupBy(*keys, "sigma", F.array_max("votes").alias("top"))
    top_counts = checkpoint(
        by_top_count.agg(
            F.count("*").alias("queries"), F.max(vote_total("votes")).alias("total")
        )
    )
    ensembles = top_counts.groupBy(*keys).agg(
        F.max("total").alias("teachers"), F.count("*").alias("n")
    )
    top_counts = checkpoint(salted_join(top_counts, ensembles, keys))

    count_window = Window.partitionBy("teachers", "sigma").orderBy("count")
    max_step = F.greatest(
        *[
            F.abs(F.col("rdp") - offset_fn("rdp").over(count_window))
            for offset_fn in (F.lag, F.lead)
        ]
    )
    cost_steps = (
        top_counts.select("teachers", "sigma")
        .distinct()
        .withColumn("count", F.expr("explode(sequence(0, teachers))"))
        .transform(_with_threshold_test, F.col("count") - F.col("teachers") * consensus)
        .transform(with_gaussian_cost, [order], "deviation")
        .withColumn("step", max_step)
        .groupBy("teachers", "sigma")
        .agg(F.expr("sort_array(collect_list(struct(count, step))).step AS steps"))
    )
    step_at_distance_sql = (
        "greatest(get(steps, top - distance), get(steps, top + distance))"
    )
    query_sensitivity_sql = (
        f"if(distance < greatest(top, teachers - top), {step_at_distance_sql}, 0)"
    )
    return (
        top_counts.join(cost_steps, ["teachers", "sigma"])
        .withColumn("distance", F.expr("explode(sequence(0, teachers - 1))"))
        .groupBy(*keys, "distance")
        .agg(F.expr(f"sum(queries * {query_sensitivity_sql}) AS local_sensitivity"))
    )


def count_data_independent_orders(
    queries: DataFrame,
    keys: Sequence[str],
    consensus: float,
    orders: Sequence[float] = ORDERS,
) -> DataFrame:
    """Count the orders at which the cost equals the worst case for all possible votes, per ensemble and sigma.

    Only the extreme cases need checking: unanimous votes for noisy max (``gnmax_orders``), and a top count of zero or
    all votes for the threshold test (``threshold_orders``).
    """
    ensemble_keys = [*keys, "sigma", "teachers"]
    ensembles = queries.groupBy(*keys, "sigma").agg(
        F.max(vote_total("votes")).alias("teachers"),
        F.max(F.size("votes")).alias("classes"),
    )
    case_template = (
        "struct({} AS is_max, {} AS deviation, {} AS margin, {} AS outcomes)"
    )
    extreme_cases = [
        case_template.format("true", "sigma", "teachers / 2", "classes"),
        case_template.format("false", "sqrt(2) * sigma", "threshold", 2),
        case_template.format("false", "sqrt(2) * sigma", "teachers - threshold", 2),
    ]
    cost_reduction = F.col("worst_case") - F.col("rdp")
    return (
        ensembles.withColumn("threshold", F.col("teachers") * float(consensus))
        .selectExpr(*ensemble_keys, f"inline(array({', '.join(extreme_cases)}))")
        .transform(with_log_tail, F.expr("margin / deviation"))
        .withColumn(
            "log_q", F.expr("least(log_q + ln(outcomes - 1), log1p(-1 / outcomes))")
        )
        .transform(with_gaussian_cost, orders, "deviation")
        .withColumn(
            "independent",
            cost_reduction
            <= F.col("worst_case") * RELATIVE_TOLERANCE + ABSOLUTE_TOLERANCE,
        )
        .groupBy(*ensemble_keys, "is_max", "rdp_order")
        .agg(F.expr("bool_and(independent) AS independent"))
        .groupBy(*ensemble_keys)
        .agg(
            F.expr("int(count_if(independent AND is_max)) AS gnmax_orders"),
            F.expr("int(count_if(independent AND NOT is_max)) AS threshold_orders"),
            F.expr("bool_and(independent OR NOT is_max) AS fully_independent"),
        )
    )

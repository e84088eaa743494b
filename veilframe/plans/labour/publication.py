"""End-to-end differentially private release of the labour survey, with a privacy budget report."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators import mechanisms, private_statistics
from veilframe.operators.mechanisms import Mechanism
from veilframe.plans.labour.layout import (
    CENTS_PER_DOLLAR,
    HOUR_THRESHOLDS,
    HOURS,
    WAGE,
    read_respondents,
)
from veilframe.plans.labour.statistics import WAGE_CAPS, WAGE_CLIP, compute_delta
from veilframe.runtime import cached, create_local_table, resolve_output_folder
from veilframe.sources import store
from veilframe.validation import require_positive

BUDGET_SCHEMA = "statistic string, epsilon double, delta double"


def _compute_wage_statistics(
    respondents: DataFrame,
    caps: Sequence[int],
    clip: int,
    epsilon_per_query: float,
    seed: str | None,
) -> DataFrame:
    options = {"unit": CENTS_PER_DOLLAR, "seed": seed}
    counts = private_statistics.private_counts_above(
        respondents, WAGE, caps, {}, epsilon_per_query, **options
    )
    mean = private_statistics.private_mean(
        respondents, WAGE, (0, clip), {}, epsilon_per_query, **options
    )
    counts = counts.selectExpr(
        "'wage_above' AS statistic",
        "cap AS cutoff",
        "noise_scale",
        "noisy_count AS value",
    )
    return counts.union(mean.selectExpr("'wage_mean'", "0", "NULL", "mean"))


def _compute_hours_statistics(
    respondents: DataFrame,
    mechanisms_by_statistic: Mapping[str, Mechanism],
    seed: str | None,
) -> DataFrame:
    statistic_structs = [
        F.struct(
            F.lit(statistic).alias("statistic"),
            F.col("threshold").alias("cutoff"),
            F.lit(mechanism.scale).alias("noise_scale"),
            mechanism.perturb("n", ["threshold"], statistic, seed).alias("value"),
        )
        for statistic, mechanism in mechanisms_by_statistic.items()
    ]
    return private_statistics.cumulative_counts(
        respondents, HOURS, HOUR_THRESHOLDS, {}
    ).select(F.inline(F.array(*statistic_structs)))


def survey_private_release(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    wage_epsilon: float = 20.0,
    hours_epsilon: float = 1.0,
    renyi_order: float = 5.0,
    renyi_budget: float = 0.001,
    renyi_delta: float = 1e-5,
    caps: tuple[int, ...] = WAGE_CAPS,
    clip: int = WAGE_CLIP,
    seed: str | None = None,
) -> DataFrame:
    """Publish noisy wage and hours statistics for the labour survey and record the privacy budget spent.

    ``wage_epsilon`` is split evenly across the per-cap counts and the mean; the Laplace and Gaussian CDFs each spend
    ``hours_epsilon``. Writes ``budget`` (epsilon and delta per statistic), then ``release`` (noisy statistics only).
    If ``output`` already contains a release, it is returned regardless of the other arguments, because resampling
    the noise would spend the budget again.
    """
    require_positive(
        wage_epsilon=wage_epsilon,
        hours_epsilon=hours_epsilon,
        renyi_budget=renyi_budget,
    )
    output = resolve_output_folder(spark, output)
    if store.published_path(spark, f"{output}/release"):
        return store.read_published(spark, f"{output}/release")

    epsilon_per_query = wage_epsilon / (len(caps) + 1)
    l2_sensitivity = math.sqrt(HOUR_THRESHOLDS)
    with cached(
        read_respondents(spark, tables, HOURS, WAGE).select(HOURS, WAGE)
    ) as respondents:
        hours_mechanisms = {
            "cdf_laplace": mechanisms.laplace(HOUR_THRESHOLDS, hours_epsilon),
            "cdf_gauss": mechanisms.gaussian(
                l2_sensitivity, hours_epsilon, compute_delta(respondents.count())
            ),
            "cdf_renyi": mechanisms.renyi(
                l2_sensitivity, renyi_order, renyi_budget, renyi_delta
            ),
        }
        budget_rows = [
            ("wage_above", epsilon_per_query * len(caps), 0.0),
            ("wage_mean", epsilon_per_query, 0.0),
        ]
        budget_rows += [
            (statistic, mechanism.epsilon, mechanism.delta)
            for statistic, mechanism in hours_mechanisms.items()
        ]
        store.publish(
            create_local_table(spark, budget_rows, BUDGET_SCHEMA).coalesce(1),
            f"{output}/budget",
        )
        release = _compute_wage_statistics(
            respondents, caps, clip, epsilon_per_query, seed
        ).union(_compute_hours_statistics(respondents, hours_mechanisms, seed))
        return store.publish(release, f"{output}/release")

"""Exact and differentially private statistics of wages, hours and occupations."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators import mechanisms, private_statistics
from veilframe.operators.mechanisms import Mechanism
from veilframe.plans.labour.layout import (
    CENTS_PER_DOLLAR,
    HOUR_THRESHOLDS,
    HOURS,
    OCCUPATIONS,
    PROVINCES,
    TENTHS_PER_HOUR,
    WAGE,
    read_respondents,
)

WAGE_CAPS = (50, 100, 200, 250)
WAGE_CLIP = 230


def compute_delta(num_respondents: int) -> float:
    """Return a delta below 1/n^2, so the risk of exposing any of n respondents is negligible. Assumes n is public."""
    return 0.9 / max(num_respondents, 1) ** 2


def laplace_release(
    spark: SparkSession, tables: str, *, epsilon: float = 1.0, seed: str | None = None
) -> DataFrame:
    """Cross-tabulate province and occupation with Laplace noise in every cell, including empty ones.

    Counts are left unrounded and may be negative, which keeps their sums unbiased.
    """
    domains = PROVINCES | OCCUPATIONS
    return private_statistics.private_counts(
        read_respondents(spark, tables, *domains), domains, epsilon, seed=seed
    )


def dp_count_above(
    spark: SparkSession,
    tables: str,
    *,
    caps: tuple[int, ...] = WAGE_CAPS,
    epsilon_per_cap: float = 4.0,
    seed: str | None = None,
) -> DataFrame:
    """Compute noisy counts of respondents earning above each hourly wage cap, per province.

    Use these to choose a clipping bound for :func:`dp_mean` without inspecting raw wages: pick a cap that few exceed.
    """
    wages = read_respondents(spark, tables, "prov", WAGE)
    return private_statistics.private_counts_above(
        wages, WAGE, caps, PROVINCES, epsilon_per_cap, unit=CENTS_PER_DOLLAR, seed=seed
    )


def dp_mean(
    spark: SparkSession,
    tables: str,
    *,
    clip: int = WAGE_CLIP,
    epsilon: float = 4.0,
    seed: str | None = None,
) -> DataFrame:
    """Estimate the mean hourly wage per province as a noisy sum divided by a noisy count.

    Wages are clipped to between 0 and ``clip`` dollars to bound the sensitivity.
    """
    wages = read_respondents(spark, tables, "prov", WAGE)
    means = private_statistics.private_mean(
        wages, WAGE, (0, clip), PROVINCES, epsilon, unit=CENTS_PER_DOLLAR, seed=seed
    )
    return means.withColumnRenamed("mean", "mean_wage")


def hours_cdf(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact counts of respondents below each weekly hours threshold, in tenths of an hour.

    This is the ground truth for the private CDFs and must not be released.
    """
    return private_statistics.cumulative_counts(
        read_respondents(spark, tables, HOURS), HOURS, HOUR_THRESHOLDS, {}
    )


def hours_cdf_bucketed(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact cumulative counts of weekly hours per survey month, using whole-hour thresholds.

    With a tenth as many thresholds, a private version would need far less noise.
    """
    month_columns = ["survyear", "survmnth"]
    hours = read_respondents(spark, tables, *month_columns, HOURS)
    num_thresholds = HOUR_THRESHOLDS // TENTHS_PER_HOUR
    return private_statistics.cumulative_counts_by_group(
        hours, HOURS, num_thresholds, month_columns, TENTHS_PER_HOUR
    )


def _release_hours_by_province(
    spark: SparkSession,
    tables: str,
    mechanism: Mechanism,
    seed: str | None,
    **reported_params: float,
) -> DataFrame:
    hours = read_respondents(spark, tables, "prov", HOURS)
    release = private_statistics.private_cdf(
        hours, HOURS, HOUR_THRESHOLDS, PROVINCES, mechanism, seed=seed
    )
    param_columns = [
        F.lit(value).alias(name) for name, value in reported_params.items()
    ]
    return release.select("prov", "threshold", *param_columns, "noisy_count")


def dp_cdf_laplace(
    spark: SparkSession, tables: str, *, epsilon: float = 1.0, seed: str | None = None
) -> DataFrame:
    """Compute cumulative counts of working hours per province with Laplace noise.

    Provides pure epsilon-DP, but the noise scale grows linearly with the number of thresholds.
    """
    mechanism = mechanisms.laplace(HOUR_THRESHOLDS, epsilon)
    return _release_hours_by_province(
        spark, tables, mechanism, seed, noise_scale=mechanism.scale
    )


def dp_cdf_gaussian(
    spark: SparkSession,
    tables: str,
    *,
    epsilon: float = 1.0,
    delta: float | None = None,
    seed: str | None = None,
) -> DataFrame:
    """Compute cumulative counts of working hours per province with Gaussian noise under (epsilon, delta)-DP.

    The noise scale grows only with the square root of the number of thresholds. If ``delta`` is omitted, it is
    derived from the number of respondents, which requires an extra count.
    """
    delta = (
        compute_delta(read_respondents(spark, tables).count())
        if delta is None
        else delta
    )
    mechanism = mechanisms.gaussian(math.sqrt(HOUR_THRESHOLDS), epsilon, delta)
    return _release_hours_by_province(
        spark, tables, mechanism, seed, sigma=mechanism.scale
    )


def dp_cdf_renyi(
    spark: SparkSession,
    tables: str,
    *,
    order: float = 5.0,
    budget: float = 0.001,
    delta: float = 1e-5,
    seed: str | None = None,
) -> DataFrame:
    """Compute cumulative counts of working hours per province with Gaussian noise under Renyi DP (RDP).

    RDP composes tightly across many releases. Each row includes the equivalent epsilon for this release.
    """
    mechanism = mechanisms.renyi(math.sqrt(HOUR_THRESHOLDS), order, budget, delta)
    return _release_hours_by_province(
        spark, tables, mechanism, seed, sigma=mechanism.scale, epsilon=mechanism.epsilon
    )


def release_error(
    spark: SparkSession, tables: str, *, epsilon: float = 1.0, seed: str | None = None
) -> DataFrame:
    """Compare the total error of Laplace and Gaussian noise on the hours CDF to help choose a mechanism.

    Evaluates both tenth-hour and whole-hour thresholds. The result contains true totals and must not be released.
    """
    hours = read_respondents(spark, tables, HOURS)
    delta = compute_delta(hours.count())
    releases = []
    for width in (1, TENTHS_PER_HOUR):
        num_thresholds = HOUR_THRESHOLDS // width
        candidates = {
            "laplace": mechanisms.laplace(num_thresholds, epsilon),
            "gauss": mechanisms.gaussian(math.sqrt(num_thresholds), epsilon, delta),
        }
        releases += [
            F.struct(
                F.lit(name).alias("mechanism"),
                F.lit(num_thresholds).alias("thresholds"),
                F.lit(width).alias("width"),
                F.lit(mechanism.scale).alias("noise_scale"),
                mechanism.perturb("n", ["threshold"], "hours error", seed).alias(
                    "noisy"
                ),
            )
            for name, mechanism in candidates.items()
        ]
    # A threshold of i hours equals 10 * i tenths, so the whole-hour CDF is a subset of the tenth-hour CDF.
    cells = (
        private_statistics.cumulative_counts(hours, HOURS, HOUR_THRESHOLDS, {})
        .select("*", F.inline(F.array(*releases)))
        .filter("threshold % width = 0")
    )
    errors = private_statistics.release_error(
        cells, ["mechanism", "thresholds", "noise_scale"], "n", "noisy"
    )
    return errors.select(
        "mechanism",
        "thresholds",
        "true_total",
        "noise_scale",
        "total_abs_error",
        "relative_error",
    )

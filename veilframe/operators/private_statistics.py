"""Differentially private counts, means and cumulative distributions of a table with one row per person.

Groups come from public ``domains``, never from the data, because the presence of a group would reveal that it is
non-empty. Noise is added to every cell, including empty ones, and rows outside the domains are dropped. Each person
belongs to only one cell, so all cells share one privacy budget (parallel composition).

``label`` identifies a release. Releases with the same seed must use different labels unless they publish the same
statistics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.functions.literals import as_column
from veilframe.operators import mechanisms
from veilframe.operators.mechanisms import Mechanism
from veilframe.validation import require_columns, require_positive

Domains = Mapping[str, Sequence]
"""Maps each grouping column to its public list of values."""


def _domain_array_and_filter(column: str, values: Sequence) -> tuple[Column, Column]:
    """Return the domain as an array column, along with a membership predicate for ``column``."""
    if not values:
        raise ValueError(f"the domain of {column} is empty")
    if isinstance(values, range) and values.step == 1:
        return F.sequence(F.lit(values[0]), F.lit(values[-1])), F.col(column).between(
            values[0], values[-1]
        )
    return F.lit(list(values)), F.col(column).isin(*values)


def totals_over_domains(
    df: DataFrame, domains: Domains, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact sum of each measure per domain cell, with 0 for empty cells. Not differentially private."""
    require_columns(df, domains)
    cells = df.sparkSession.range(1, numPartitions=1).drop("id")
    for column, values in domains.items():
        domain_array, in_domain = _domain_array_and_filter(column, values)
        cells = cells.withColumn(column, F.explode(domain_array))
        df = df.filter(in_domain)
    measures_df = df.select(
        *domains, *[measure.alias(name) for name, measure in measures.items()]
    )
    # A fractional code can pass the range filter, so keep only groups that match a public cell.
    return (
        measures_df.unionByName(
            cells.withColumn("_public", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*domains)
        .agg(
            F.max("_public").alias("_public"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures],
        )
        .filter("_public")
        .drop("_public")
    )


def _nan_to_null(df: DataFrame, column: str) -> Column:
    """Replace NaN with null in ``column``, since Spark orders NaN above every number."""
    require_columns(df, [column])
    is_float = df.schema[column].dataType.simpleString() in ("float", "double")
    return F.when(~F.isnan(column), F.col(column)) if is_float else F.col(column)


def private_counts(
    df: DataFrame,
    domains: Domains,
    epsilon: float,
    *,
    label: str = "counts",
    seed: str | None = None,
) -> DataFrame:
    """Return the ``noisy_count`` of rows in each cell, with its Laplace ``noise_scale``."""
    mechanism = mechanisms.laplace(1, epsilon)
    noisy_count = mechanism.perturb("n", list(domains), label, seed)
    counts = totals_over_domains(df, domains, {"n": F.lit(1)})
    return counts.select(
        *domains,
        F.lit(mechanism.scale).alias("noise_scale"),
        noisy_count.alias("noisy_count"),
    )


def private_counts_above(
    df: DataFrame,
    value_col: str,
    caps: Sequence[float],
    domains: Domains,
    epsilon_per_cap: float,
    *,
    unit: int = 1,
    label: str = "above",
    seed: str | None = None,
) -> DataFrame:
    """Return the ``noisy_count`` of rows where ``value_col / unit > cap``, per cell and ``cap``."""
    mechanism = mechanisms.laplace(1, epsilon_per_cap)
    value = _nan_to_null(df, value_col)
    indicators = {
        f"_above_{i}": (value > cap * unit).cast("int") for i, cap in enumerate(caps)
    }
    cap_counts = [
        F.struct(F.lit(cap).alias("cap"), F.col(name).alias("n"))
        for cap, name in zip(caps, indicators)
    ]
    noisy_count = mechanism.perturb(
        "n", [*domains, "cap"], (label, value_col, unit), seed
    )
    return (
        totals_over_domains(df, domains, indicators)
        .select(*domains, F.inline(F.array(*cap_counts)))
        .select(
            *domains,
            "cap",
            F.lit(mechanism.scale).alias("noise_scale"),
            noisy_count.alias("noisy_count"),
        )
    )


def private_mean(
    df: DataFrame,
    value_col: str,
    bounds: tuple[float, float],
    domains: Domains,
    epsilon: float,
    *,
    unit: int = 1,
    label: str = "mean",
    seed: str | None = None,
) -> DataFrame:
    """Estimate the per-cell ``mean`` of ``value_col / unit``, with values clipped to public ``bounds``.

    The mean is ``noisy_sum / max(noisy_count, 1)``, with the budget split evenly between the sum and the count.
    Integer amounts, such as cents, are summed exactly and scaled afterwards.
    """
    low, high = bounds
    if not low < high:
        raise ValueError(f"the clipping bounds must be ascending, got {bounds}")
    require_positive(epsilon=epsilon, unit=unit)
    sum_mechanism, count_mechanism = (
        mechanisms.laplace(sens, epsilon / 2) for sens in (max(abs(low), abs(high)), 1)
    )
    value = _nan_to_null(df, value_col)
    clipped = (
        F.when(value < low * unit, low * unit)
        .when(value > high * unit, high * unit)
        .otherwise(value)
    )
    release_key = (label, value_col, unit, bounds)
    return (
        totals_over_domains(
            df, domains, {"_sum": clipped, "_count": value.isNotNull().cast("int")}
        )
        .withColumn("_sum", F.col("_sum") / unit)
        .select(
            *domains,
            sum_mechanism.perturb(
                "_sum", list(domains), (release_key, "sum"), seed
            ).alias("noisy_sum"),
            count_mechanism.perturb(
                "_count", list(domains), (release_key, "count"), seed
            ).alias("noisy_count"),
        )
        .withColumn("mean", F.expr("noisy_sum / greatest(noisy_count, 1)"))
    )


def cumulative_counts(
    df: DataFrame, value_col: str, n_thresholds: int, domains: Domains, width: int = 1
) -> DataFrame:
    """Return the exact count ``n`` of rows with ``floor(value_col / width) < threshold``, per cell and ``threshold``.

    Thresholds start at 0. Each row is counted once, at the first threshold it falls below, followed by a cumulative
    sum over at most ``n_thresholds`` rows per cell. Not differentially private.
    """
    bucketed_df = df.withColumn(
        "threshold", _first_threshold(df, value_col, n_thresholds, width)
    )
    histogram = totals_over_domains(
        bucketed_df, {**domains, "threshold": range(n_thresholds)}, {"n": F.lit(1)}
    )
    return _cumulative_sum(histogram, list(domains))


def cumulative_counts_by_group(
    df: DataFrame,
    value_col: str,
    n_thresholds: int,
    group_cols: Sequence[str],
    width: int = 1,
) -> DataFrame:
    """Compute :func:`cumulative_counts` for the groups present in the data, including those with only null values."""
    first_threshold = _first_threshold(df, value_col, n_thresholds, width)
    histogram = (
        df.groupBy(
            *group_cols,
            F.coalesce(first_threshold, F.lit(n_thresholds)).alias("threshold"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy(*group_cols)
        .agg(
            F.expr("map_from_entries(collect_list(struct(threshold, n))) AS _entering")
        )
        .withColumn("threshold", F.expr(f"explode(sequence(0, {n_thresholds - 1:d}))"))
        .select(
            *group_cols, "threshold", F.expr("coalesce(_entering[threshold], 0) AS n")
        )
    )
    return _cumulative_sum(histogram, group_cols)


def _first_threshold(
    df: DataFrame, value_col: str, n_thresholds: int, width: int
) -> Column:
    """Return the lowest threshold above the value's bucket, or null if there is none."""
    require_positive(thresholds=n_thresholds, width=width)
    bucket = F.floor(_nan_to_null(df, value_col) / width)
    return F.when(bucket < 0, 0).when(bucket < n_thresholds - 1, bucket + 1).cast("int")


def _cumulative_sum(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return histogram.withColumn(
        "n", F.sum("n").over(Window.partitionBy(*group_cols).orderBy("threshold"))
    )


def private_cdf(
    df: DataFrame,
    value_col: str,
    n_thresholds: int,
    domains: Domains,
    mechanism: Mechanism,
    *,
    width: int = 1,
    label: str = "cdf",
    seed: str | None = None,
) -> DataFrame:
    """Return :func:`cumulative_counts` with noise added as ``noisy_count``, without clamping or smoothing.

    One person can change up to ``n_thresholds`` counts by one, so calibrate ``mechanism`` to an L1 sensitivity of
    ``n_thresholds`` or an L2 sensitivity of its square root.
    """
    cell_cols = [*domains, "threshold"]
    noisy = mechanism.perturb("n", cell_cols, (label, value_col, width), seed)
    return cumulative_counts(df, value_col, n_thresholds, domains, width).select(
        *cell_cols, noisy.alias("noisy_count")
    )


def release_error(
    cells: DataFrame,
    release_cols: Sequence[str],
    true_col: str,
    noisy_col: str | Column,
) -> DataFrame:
    """Compute the total absolute and relative error per release.

    The result contains true totals, so it is for the data owner only.
    """
    # Decimal addition is exact, so the total is independent of row order.
    abs_error = F.abs(as_column(noisy_col) - F.col(true_col)).cast("decimal(28, 9)")
    return (
        cells.groupBy(*release_cols)
        .agg(
            F.sum(true_col).alias("true_total"),
            F.sum(abs_error).cast("double").alias("total_abs_error"),
        )
        .withColumn("relative_error", F.expr("try_divide(total_abs_error, true_total)"))
    )

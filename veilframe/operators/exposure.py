"""Disclosure risk audits for data owners, covering linkage attacks and differencing attacks on exact statistics.

Every audit aggregates to one row per group before joining, which avoids many-to-many joins within a group.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import number_array
from veilframe.operators import classes
from veilframe.operators.classes import Views
from veilframe.operators.joins import salted_join, with_group_totals
from veilframe.runtime import checkpoint
from veilframe.validation import require_columns

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8%, and near-exact counts below a thousand.
MAX_SCAN_COLUMNS = 10


def _has_all_view_values(views: Views) -> Column:
    """Check whether a row of stacked views is non-null in every column of its view."""
    non_null_count = sum(
        F.col(column).isNotNull().cast("int") for column in classes.view_keys(views)[1:]
    )
    return (
        non_null_count
        == number_array(len(set(columns)) for columns in views.values())[F.col("view")]
    )


def linkage(
    people: DataFrame,
    release: DataFrame,
    key: str,
    qi_cols: Sequence[str],
    sensitive_col: str,
) -> DataFrame:
    """Count the release rows that match each person on ``qi_cols``. Nulls never match.

    A person with exactly one candidate is ``reidentified``. ``revealed`` is the sensitive value if the candidates have
    only one distinct value.
    """
    require_columns(people, [key, *qi_cols])
    profiles = checkpoint(
        classes.class_profiles(release, qi_cols, sensitive_col).select(
            *qi_cols, "n", "only_value"
        )
    )
    # Keep classes with null join keys in the join, so that they are salted like any other large class.
    is_linkable = F.array_min(
        F.array(*[F.col(column).isNotNull() for column in qi_cols])
    )
    candidate_count = F.coalesce(F.when(is_linkable, F.col("n")), F.lit(0))
    return salted_join(
        people.select(key, *qi_cols), profiles, qi_cols, spread_by=[key], how="left"
    ).select(
        key,
        candidate_count.alias("candidates"),
        (candidate_count == 1).alias("reidentified"),
        F.when(is_linkable, F.col("only_value")).alias("revealed"),
    )


def reidentification_risk(
    release: DataFrame, views: Views, sensitive_col: str
) -> DataFrame:
    """Summarize re-identification risk per ``view``, assuming an attacker knows the view's columns for everyone."""
    stacked = classes.stack_views(release, views, sensitive_col)
    profiles = classes.class_profiles(
        stacked, classes.view_keys(views), "sensitive_value"
    )
    return classes.summarize_views(
        profiles.withColumn("_linkable", _has_all_view_values(views)),
        views,
        "coalesce(sum(n), 0) AS people",
        "sum(if(_linkable, n, 0)) AS linkable",
        "count_if(_linkable AND n = 1) AS singled_out",
        "sum(if(_linkable AND n <= 5, n, 0)) AS at_most_five",
        "sum(if(_linkable AND distinct_values = 1, n, 0)) AS revealed",
        # Each of a class's n members has risk 1/n, so every class adds exactly one to the total.
        "try_divide(count_if(_linkable), sum(if(_linkable, n, 0))) AS mean_risk",
    )


def differencing_by_sum(
    df: DataFrame, key: str, value_col: str, selectors: Views
) -> DataFrame:
    """Simulate a differencing attack on the sum of ``value_col``, per row and selector ``view``.

    Compares the sum with and without the rows that match the target row on the selector's columns. If no other row
    matches, the target is ``exposed``.
    """
    require_columns(df, [key, value_col])
    non_null_df = df.filter(F.col(value_col).isNotNull())
    keys = classes.view_keys(selectors)
    targets = non_null_df.withColumns({"_key": F.col(key), "_value": F.col(value_col)})
    stacked = classes.stack_views(targets, selectors, carry=["_key", "_value"]).filter(
        _has_all_view_values(selectors)
    )
    totals = {"matched": F.count("*"), "recovered": F.sum("_value")}
    return (
        with_group_totals(stacked, keys, totals, size="matched", spread_by=["_key"])
        .withColumn("sum_all", non_null_df.agg(F.sum(value_col)).scalar())
        .select(
            F.col("_key").alias(key),
            classes.view_name(selectors).alias("view"),
            "matched",
            "sum_all",
            F.expr("sum_all - recovered AS sum_without"),
            "recovered",
            F.expr("matched = 1 AS exposed"),
        )
    )


def differencing_by_mean(
    df: DataFrame,
    key: str,
    value_col: str,
    group_cols: Sequence[str],
    selector_cols: Sequence[str],
) -> DataFrame:
    """Simulate a differencing attack on each row using its group's mean and count, with and without the selected rows.

    ``recovered`` is n * mean_all - n_without * mean_without, computed from the exact sums underlying the two means.
    """
    require_columns(df, [key, value_col, *group_cols, *selector_cols])
    non_null_df = df.filter(F.col(value_col).isNotNull())
    by_selection = non_null_df.groupBy(*group_cols, *selector_cols)
    subtotals = checkpoint(
        by_selection.agg(
            F.count("*").alias("removed"), F.sum(value_col).alias("recovered")
        )
    )
    totals = subtotals.groupBy(*group_cols).agg(
        F.sum("removed").alias("n"), F.sum("recovered").alias("total")
    )
    targets = non_null_df.dropna(subset=list(selector_cols)).select(
        key, *group_cols, *selector_cols
    )
    targets = salted_join(
        targets,
        subtotals,
        [*group_cols, *selector_cols],
        size="removed",
        spread_by=[key],
    )
    return salted_join(targets, totals, group_cols, spread_by=[key]).select(
        key,
        "n",
        F.expr("total / n AS mean_all"),
        F.expr("n - removed AS n_without"),
        F.expr("try_divide(total - recovered, n - removed) AS mean_without"),
        "recovered",
        F.expr("removed = 1 AS exposed"),
    )


def uniqueness_scan(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the number of classes for every non-empty subset of ``columns`` in a single scan.

    Each column is hashed once, including nulls, and a subset's hashes feed a HyperLogLog sketch. Only the sketches
    are shuffled.
    """
    require_columns(df, columns)
    if not 0 < len(columns) <= MAX_SCAN_COLUMNS:
        raise ValueError(
            f"give 1 to {MAX_SCAN_COLUMNS} columns; the number of subsets doubles with each"
        )
    indices = range(len(columns))
    subsets = [
        subset
        for size in indices
        for subset in itertools.combinations(indices, size + 1)
    ]
    estimates = []
    for subset in subsets:
        sketch = f"hll_sketch_agg(xxhash64({', '.join(f'hash_{i}' for i in subset)}), {SKETCH_BITS})"
        members = ", ".join(map(str, subset))
        estimates.append(
            f"struct(array({members}) AS members, hll_sketch_estimate({sketch}) AS approx_classes)"
        )
    column_names = F.array(*map(F.lit, columns))
    return (
        df.select(
            *[
                F.xxhash64(F.isnull(column), column).alias(f"hash_{i}")
                for i, column in enumerate(columns)
            ]
        )
        .selectExpr(
            "count(*) AS total_rows", f"array({', '.join(estimates)}) AS estimates"
        )
        .select("total_rows", F.inline("estimates"))
        .select(
            F.array_join(
                F.transform("members", lambda index: column_names[index]), "+"
            ).alias("qi_set"),
            F.size("members").alias("n_columns"),
            "total_rows",
            "approx_classes",
            F.expr(
                "try_divide(least(approx_classes, total_rows), total_rows) AS distinct_ratio"
            ),
        )
    )

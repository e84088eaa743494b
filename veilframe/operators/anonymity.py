"""k-anonymity (Sweeney 2002) and l-diversity (Machanavajjhala et al. 2007): checks, costs and policy search."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.coarsen import zero_digits
from veilframe.functions.literals import explode_grid, number_array
from veilframe.operators import classes
from veilframe.operators.classes import Views
from veilframe.operators.generalize import require_integers
from veilframe.validation import require_choice, require_positive

DIVERSITY_KINDS = ("probabilistic", "entropy")

# A class with l equally frequent values is exactly at the entropy threshold and must not fail due to rounding error.
ENTROPY_TOLERANCE = 1e-12


def is_diverse(diversity: float, kind: str = "probabilistic") -> Column:
    """Check whether a row of :func:`classes.class_profiles` is l-diverse for l = ``diversity``.

    ``probabilistic``: no value's relative frequency exceeds 1/l. ``entropy``: the class has at least log2(l) bits of
    entropy. The result is null if the class has no non-null sensitive values.
    """
    require_positive(diversity=diversity)
    require_choice("kind of diversity", kind, DIVERSITY_KINDS)
    if kind == "probabilistic":
        return F.expr("n_values / top_count") >= diversity
    return F.col("entropy") >= math.log2(diversity) - ENTROPY_TOLERANCE


def _costs_by_k(sizes: DataFrame, view_count: int, ks: Sequence[int]) -> DataFrame:
    for k in ks:
        require_positive(k=k)
    return (
        classes.pad_views(sizes.select("view", "n"), view_count)
        .withColumn("k", explode_grid(ks))
        .groupBy("view", "k")
        .agg(
            F.expr("coalesce(sum(n), 0) AS total_rows"),
            F.expr("count(n) AS classes"),
            F.expr("min(n) AS smallest_class"),
            F.expr("count_if(n < k) AS classes_below_k"),
            F.expr("sum(if(n < k, n, 0)) AS rows_below_k"),
        )
    )


def k_anonymity(df: DataFrame, views: Views, ks: Sequence[int]) -> DataFrame:
    """Return ``is_anonymous`` and the number of classes and rows to suppress, per ``view`` and ``k``."""
    sizes = classes.class_sizes(
        classes.stack_views(df, views), classes.view_keys(views)
    )
    result_cols = {
        "view": classes.view_name(views),
        "is_anonymous": F.expr("classes_below_k = 0"),
    }
    return _costs_by_k(sizes, len(views), ks).withColumns(result_cols)


def _view_profiles(
    df: DataFrame, views: Views, sensitive_col: str | Mapping[str, str]
) -> DataFrame:
    stacked = classes.stack_views(df, views, sensitive_col)
    return classes.class_profiles(stacked, classes.view_keys(views), "sensitive_value")


def l_diversity(
    df: DataFrame,
    views: Views,
    sensitive_col: str,
    diversity: float,
    kinds: Sequence[str] = DIVERSITY_KINDS,
) -> DataFrame:
    """Return ``is_diverse`` and the failing class and row counts per ``view`` and ``kind``, ignoring null values."""
    checks = [
        F.struct(F.lit(kind).alias("kind"), is_diverse(diversity, kind).alias("passes"))
        for kind in kinds
    ]
    profiles = _view_profiles(df, views, sensitive_col).filter("n_values > 0")
    return (
        classes.pad_views(profiles, len(views))
        .select("view", "n_values", F.inline(F.array(*checks)))
        .groupBy("view", "kind")
        .agg(
            F.expr("count(n_values) AS classes"),
            F.expr("count_if(NOT passes) AS failing_classes"),
            F.expr("sum(if(NOT passes, n_values, 0)) AS failing_rows"),
        )
        .withColumns(
            {
                "view": classes.view_name(views),
                "is_diverse": F.expr("failing_classes = 0"),
            }
        )
    )


def audit(
    df: DataFrame,
    views: Views,
    sensitive_col: str | Mapping[str, str],
    ks: Sequence[int] = (),
) -> DataFrame:
    """Report the largest k and l satisfied, the homogeneous class count and ``rows_below_<k>`` per ``view``."""
    return classes.summarize_views(
        _view_profiles(df, views, sensitive_col),
        views,
        "count(n) AS classes",
        "min(n) AS k",
        *[f"sum(if(n < {k:d}, n, 0)) AS rows_below_{k:d}" for k in ks],
        "count_if(distinct_values = 1) AS homogeneous_classes",
        "min(n_values / top_count) AS max_l_probabilistic",
        "pow(2, min(entropy)) AS max_l_entropy",
    )


def count_duplicates(df: DataFrame, views: Views) -> DataFrame:
    """Count duplicate rows per ``view``, comparing only the view's columns and excluding first occurrences."""
    return classes.summarize_views(
        classes.class_sizes(classes.stack_views(df, views), classes.view_keys(views)),
        views,
        "coalesce(sum(n), 0) AS total_rows",
        "count(n) AS distinct_rows",
        "coalesce(sum(n - 1), 0) AS duplicate_rows",
        "coalesce(max(n), 0) AS largest_group",
    )


def _policy_settings(
    digits: Mapping[str, Sequence[int]], maskable: Sequence[str]
) -> dict[str, Column]:
    """Build one expression per policy setting, looked up by the policy index in the ``view`` column."""
    choices = {f"{column}_digits": levels for column, levels in digits.items()}
    choices |= {f"{column}_masked": (False, True) for column in maskable}
    by_setting = zip(*itertools.product(*choices.values()))
    return {
        name: number_array(values)[F.col("view")]
        for name, values in zip(choices, by_setting)
    }


def policy_costs(
    df: DataFrame,
    qi_cols: Sequence[str],
    digits: Mapping[str, Sequence[int]],
    ks: Sequence[int],
    maskable: Sequence[str] = (),
) -> DataFrame:
    """Compute the suppression cost of every combination of ``digits`` levels and masks, per ``k``.

    A policy is identified by its ``<column>_digits`` and ``<column>_masked`` values. The table is aggregated once at
    the finest granularity, and only those counts are rolled up for each policy.
    """
    require_integers(df, list(digits))
    if not {*digits, *maskable} <= set(qi_cols):
        raise ValueError("only quasi-identifiers can be generalized or masked")
    settings = _policy_settings(digits, maskable)
    policy_count = math.prod(map(len, digits.values())) * 2 ** len(maskable)
    generalized_cols = {
        column: F.coalesce(
            *[
                F.when(settings[f"{column}_digits"] == n, zero_digits(column, n))
                for n in levels
            ]
        )
        for column, levels in digits.items()
    }
    sizes = (
        classes.class_sizes(df, qi_cols)
        .withColumn("view", explode_grid(range(policy_count)))
        .withColumns(generalized_cols)
        .withColumns(
            {
                column: F.when(~settings[f"{column}_masked"], F.col(column))
                for column in maskable
            }
        )
        .groupBy("view", *qi_cols)
        .agg(F.sum("n").alias("n"))
    )
    return _costs_by_k(sizes, policy_count, ks).withColumns(settings).drop("view")


def best_policy(
    df: DataFrame,
    qi_cols: Sequence[str],
    digits: Mapping[str, Sequence[int]],
    ks: Sequence[int],
    max_suppressed_percent: float,
    maskable: Sequence[str] = (),
) -> DataFrame:
    """Select the policy that retains the most classes within the suppression limit, per ``k``.

    A ``k`` with no qualifying policy gets no row. Ties go to the policy with the least generalization, comparing the
    settings in the order in which they were given.
    """
    settings = list(_policy_settings(digits, maskable))
    policy = F.struct(
        *settings, "kept_classes", F.col("rows_below_k").alias("suppressed_rows")
    )
    return (
        policy_costs(df, qi_cols, digits, ks, maskable)
        .filter(
            F.col("rows_below_k") * 100 <= F.col("total_rows") * max_suppressed_percent
        )
        .withColumn("kept_classes", F.expr("classes - classes_below_k"))
        .groupBy("k")
        .agg(
            F.min_by(policy, F.struct(-F.col("kept_classes"), *settings)).alias(
                "policy"
            )
        )
        .select("k", "policy.*")
    )

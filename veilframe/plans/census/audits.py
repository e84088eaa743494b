"""Audit census data for k-anonymity and l-diversity, and measure the cost of generalization policies."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.functions.coarsen import truncate_to_band, zero_digits
from veilframe.operators import anonymity, classes
from veilframe.operators.generalize import generalize_by_hierarchy, generalize
from veilframe.plans.census.layout import (
    IDENTIFIERS,
    KEY,
    QUASI_IDENTIFIERS,
    SENSITIVE,
    coarse_categories,
    read_people,
)
from veilframe.runtime import resolve_output_folder
from veilframe.sources.store import publish
from veilframe.sources.tables import read_table

# Generalization levels: the number of digits to zero, from none to all, in a five-digit zip and a two-digit age.
DIGIT_LEVELS = {"zip": range(6), "age": range(3)}


def anonymity_audit_report(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    ks: tuple[int, ...] = (3, 7),
) -> DataFrame:
    """Report k, l and the number of rows requiring suppression for five raw and generalized census views.

    Run this job first on any table intended for release. All views share one scan. Writes
    ``anonymity_report``, with one row per view.
    """
    generalized = {
        f"coarse_{name}": column for name, column in coarse_categories().items()
    }
    generalized |= {
        "decade": zero_digits("age", 1),
        "zip2": zero_digits("zip", 2),
        "zip3": zero_digits("zip", 3),
    }
    views = {
        "raw": ["education", "marital_status"],
        "birth": ["education", "marital_status", "sex"],
        "coarse": ["coarse_education", "coarse_marital_status"],
        "zip2": ["sex", "decade", "zip2"],
        "zip3": ["sex", "decade", "zip3"],
    }
    sensitive_by_view = dict.fromkeys(views, SENSITIVE) | {"birth": "dob"}
    report_df = anonymity.audit(
        read_people(spark, tables).withColumns(generalized),
        views,
        sensitive_by_view,
        ks,
    )
    return publish(
        report_df.withColumnRenamed("view", "view_name"),
        f"{resolve_output_folder(spark, output)}/anonymity_report",
    )


def equivalence_classes(
    spark: SparkSession, tables: str, *, qis: tuple[str, ...] = QUASI_IDENTIFIERS
) -> DataFrame:
    """List the equivalence classes over ``qis``, with each class's size and rank.

    Small classes have the highest re-identification risk. Classes of equal size share a rank.
    """
    return classes.rank_by_size(classes.class_sizes(read_people(spark, tables), qis))


def k_anonymity(spark: SparkSession, tables: str, *, max_k: int = 10) -> DataFrame:
    """Check k-anonymity for each k up to ``max_k`` on three sets of quasi-identifiers.

    Each row also counts the classes smaller than k, which indicates whether suppression is a viable fix.
    """
    views = classes.make_views(
        ["education", "marital_status"], QUASI_IDENTIFIERS, ["occupation"]
    )
    results_df = anonymity.k_anonymity(
        read_people(spark, tables), views, range(1, max_k + 1)
    )
    return results_df.selectExpr(
        "view AS qi_set", "k", "smallest_class", "is_anonymous", "classes_below_k"
    )


def generalization_sweep(
    spark: SparkSession, tables: str, *, ks: tuple[int, ...] = (3, 7)
) -> DataFrame:
    """Count the classes and rows below k for every combination of zip and age generalization levels.

    The result shows the trade-off between information loss and row suppression.
    """
    costs_df = anonymity.policy_costs(
        read_people(spark, tables), QUASI_IDENTIFIERS, DIGIT_LEVELS, ks
    )
    return costs_df.select(
        "k",
        "zip_digits",
        "age_digits",
        "total_rows",
        "classes",
        "classes_below_k",
        "rows_below_k",
    )


def minimal_generalization(
    spark: SparkSession,
    tables: str,
    *,
    ks: tuple[int, ...] = (3, 7),
    max_suppressed_percent: float = 2.0,
) -> DataFrame:
    """Select the generalization policy with the least information loss for each k, within the suppression limit.

    Utility is measured by the number of retained classes. Values of k that no policy satisfies are omitted.
    """
    people_df = read_people(spark, tables)
    return anonymity.best_policy(
        people_df,
        QUASI_IDENTIFIERS,
        DIGIT_LEVELS,
        ks,
        max_suppressed_percent,
        maskable=["sex"],
    )


def sensitive_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the income distribution by generalized education and marital status.

    A share near 1 means that group membership almost certainly discloses a person's income.
    """
    generalized_df = read_people(spark, tables).withColumns(coarse_categories())
    return classes.sensitive_distribution(
        generalized_df, ["education", "marital_status"], SENSITIVE
    )


def homogeneity_audit(
    spark: SparkSession, tables: str, *, zip_digits: int = 3, age_digits: int = 1
) -> DataFrame:
    """Flag generalized equivalence classes that have a single distinct income value.

    Regardless of class size, an attacker who can link a person to such a class learns their income.
    """
    generalized_df = generalize(
        read_people(spark, tables), digits={"zip": zip_digits, "age": age_digits}
    )
    return classes.class_profiles(
        generalized_df, QUASI_IDENTIFIERS, SENSITIVE
    ).selectExpr(
        *QUASI_IDENTIFIERS,
        "n",
        "distinct_values AS distinct_targets",
        "distinct_values = 1 AS homogeneous",
        "only_value AS revealed_target",
    )


def l_diversity_check(
    spark: SparkSession,
    tables: str,
    *,
    sensitive: str = "dob",
    diversity: float = 2.0,
    kinds: tuple[str, ...] = anonymity.DIVERSITY_KINDS,
) -> DataFrame:
    """Check probabilistic and entropy l-diversity on three sets of quasi-identifiers.

    Rows with a null sensitive value are excluded.
    """
    views = classes.make_views(
        ["education", "marital_status", "sex"],
        ["education", "sex"],
        ["marital_status", "sex"],
    )
    results_df = anonymity.l_diversity(
        read_people(spark, tables), views, sensitive, diversity, kinds
    )
    return results_df.withColumnRenamed("view", "qi_set")


def max_l(
    spark: SparkSession,
    tables: str,
    *,
    qis: tuple[str, ...] = ("occupation",),
    sensitive: str = SENSITIVE,
) -> DataFrame:
    """Find the largest k and l that the census data already satisfies for the given columns.

    Use this to choose a realistic guarantee before enforcing it in a release.
    """
    report_df = anonymity.audit(
        read_people(spark, tables), classes.make_views(qis), sensitive
    )
    return report_df.withColumnRenamed("view", "qi_set")


def duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate records over all non-key columns and over column subsets.

    Duplicates inflate equivalence class sizes, which overstates a table's anonymity.
    """
    people_df = read_people(spark, tables).drop(KEY)
    views = {
        "identified": people_df.columns,
        "deidentified": [
            column for column in people_df.columns if column not in IDENTIFIERS
        ],
        "small": ["education", "marital_status", SENSITIVE],
    }
    return anonymity.count_duplicates(people_df, views).withColumnRenamed(
        "view", "column_set"
    )


def hierarchy_exposure_profile(
    spark: SparkSession, tables: str, *, balance_digits: int = 3
) -> DataFrame:
    """Roll customers up to region and balance band, and measure the disclosure risk of their market segment.

    Demonstrates generalization with a lookup table rather than by zeroing digits.
    """
    customers_df = read_table(spark, tables, "customer")
    nations_df = read_table(spark, tables, "nation")
    generalized_df = (
        generalize_by_hierarchy(
            customers_df,
            "c_nationkey",
            nations_df,
            child="n_nationkey",
            parent="n_regionkey",
        )
        .withColumnRenamed("c_nationkey", "region_key")
        .withColumn("balance_band", truncate_to_band("c_acctbal", balance_digits))
    )
    return classes.class_profiles(
        generalized_df, ["region_key", "balance_band"], "c_mktsegment"
    ).selectExpr(
        "region_key",
        "balance_band",
        "n",
        "distinct_values AS distinct_segments",
        "top_count / nullif(n_values, 0) AS top_share",
        "pow(2, entropy) AS entropy_l",
    )

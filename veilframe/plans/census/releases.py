"""Publish anonymized census releases, validating the written files before they become visible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from veilframe.operators import suppression
from veilframe.operators.generalize import generalize
from veilframe.operators.suppression import Guarantee
from veilframe.plans.census.layout import (
    IDENTIFIERS,
    KEY,
    QUASI_IDENTIFIERS,
    SENSITIVE,
    read_people,
)
from veilframe.runtime import checkpoint, resolve_output_folder
from veilframe.sources.store import publish


def _publish_release(
    people_df: DataFrame, columns: Sequence[str], guarantee: Guarantee, output: str
) -> DataFrame:
    verdicts_df = checkpoint(suppression.evaluate_classes(people_df, guarantee))
    retained_df = suppression.suppress(
        people_df, verdicts_df, guarantee.qis, spread_by=[KEY]
    ).select(*columns)
    release_df = publish(
        retained_df,
        f"{output}/release",
        check=lambda df: suppression.verify(df, guarantee),
    )
    publish(suppression.suppression_report(verdicts_df), f"{output}/suppression_report")
    return release_df


def k_anonymous_release(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    k: int = 7,
    zip_digits: int = 3,
    age_digits: int = 1,
) -> DataFrame:
    """Publish a census release that is k-anonymous over sex and generalized zip and age.

    Writes ``release``, fully overwriting any previous version, and ``suppression_report``.
    """
    people_df = generalize(
        read_people(spark, tables),
        drop=IDENTIFIERS,
        digits={"zip": zip_digits, "age": age_digits},
    )
    return _publish_release(
        people_df,
        people_df.drop(KEY).columns,
        Guarantee(QUASI_IDENTIFIERS, k),
        resolve_output_folder(spark, output),
    )


def l_diverse_release(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    k: int = 3,
    diversity: float = 1.25,
    kind: str = "probabilistic",
    zip_digits: int = 3,
    age_digits: int = 1,
) -> DataFrame:
    """Publish only the census equivalence classes that are both k-anonymous and l-diverse in income.

    Writes ``release``, fully overwriting any previous version, and ``suppression_report``.
    """
    guarantee = Guarantee(QUASI_IDENTIFIERS, k, SENSITIVE, diversity, kind)
    people_df = generalize(
        read_people(spark, tables),
        drop=IDENTIFIERS,
        digits={"zip": zip_digits, "age": age_digits},
    )
    return _publish_release(
        people_df,
        ["zip", "age", "sex", "occupation", SENSITIVE],
        guarantee,
        resolve_output_folder(spark, output),
    )

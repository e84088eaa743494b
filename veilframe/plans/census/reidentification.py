"""Audit disclosure risk in de-identified census data: linkage attacks, small groups and differencing attacks."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.operators import exposure
from veilframe.operators.classes import make_views
from veilframe.operators.generalize import drop_identifiers
from veilframe.operators.profile import nested_group_stats
from veilframe.plans.census.layout import (
    IDENTIFIERS,
    KEY,
    QUASI_IDENTIFIERS,
    SENSITIVE,
    read_people,
)
from veilframe.runtime import resolve_output_folder
from veilframe.sources.store import publish

OUTSIDER_KNOWLEDGE = make_views(
    ["zip"],
    ["dob"],
    ["zip", "dob"],
    ["zip", "age", "sex"],
    ["zip", "dob", "sex"],
    ["age", "sex", "education", "marital_status"],
)


def reidentification_report(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Drop the row ID, name and SSN, then count the records that can still be re-identified by quasi-identifiers.

    Writes ``deidentified`` and ``reidentification_report``. The report contains only counts and no identifiers.
    """
    output = resolve_output_folder(spark, output)
    release_df = publish(
        drop_identifiers(read_people(spark, tables), [KEY, "name", "ssn"]),
        f"{output}/deidentified",
    )
    report_df = exposure.reidentification_risk(
        release_df, OUTSIDER_KNOWLEDGE, SENSITIVE
    )
    report_df = report_df.withColumnsRenamed(
        {"view": "known", "revealed": "target_revealed"}
    )
    return publish(report_df, f"{output}/reidentification_report")


def linkage_audit(
    spark: SparkSession, tables: str, *, known: tuple[str, ...] = QUASI_IDENTIFIERS
) -> DataFrame:
    """Simulate a linkage attack by counting the de-identified rows that match each person on the ``known`` columns.

    A unique match re-identifies the person. Multiple matches still disclose income if they all have the same value.
    """
    people_df = read_people(spark, tables)
    matches_df = exposure.linkage(
        people_df,
        drop_identifiers(people_df, [KEY, *IDENTIFIERS]),
        KEY,
        known,
        SENSITIVE,
    )
    return matches_df.withColumnRenamed("revealed", "revealed_target")


def group_stats(
    spark: SparkSession, tables: str, *, groups: tuple[str, ...] = ("education", "sex")
) -> DataFrame:
    """Compute row counts and mean age at each grouping level, flagging cells with disclosure risk.

    The mean of a single-person group discloses that person's value and should not be published.
    """
    stats_df = nested_group_stats(read_people(spark, tables), groups, "age")
    return stats_df.withColumnsRenamed({"n_values": "n_ages", "mean": "mean_age"})


def differencing_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Report whose age a differencing attack can recover from exact sums computed with and without them.

    People are excluded either by name or by zip, birth date and sex. Demonstrates why sums need noise.
    """
    selectors = make_views(["name"], ["zip", "dob", "sex"])
    audit_df = exposure.differencing_by_sum(
        read_people(spark, tables), KEY, "age", selectors
    )
    return audit_df.withColumnRenamed("view", "selector")


def differencing_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Report whose age can be recovered from an education group's mean and count, with and without their name.

    Publishing only means does not prevent differencing attacks, because mean times count gives the sum.
    """
    return exposure.differencing_by_mean(
        read_people(spark, tables), KEY, "age", ["education"], ["name"]
    )


def approx_uniqueness_scan(
    spark: SparkSession,
    tables: str,
    *,
    attributes: tuple[str, ...] = (
        "zip",
        "dob",
        "age",
        "sex",
        "education",
        "marital_status",
    ),
) -> DataFrame:
    """Estimate the distinct count for every subset of ``attributes``.

    A uniqueness ratio near 1 means the combination acts as an identifier and warrants an exact audit.
    """
    return exposure.uniqueness_scan(read_people(spark, tables), attributes)

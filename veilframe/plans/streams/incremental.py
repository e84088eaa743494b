"""Incremental jobs. When rerun with the same ``output``, each resumes from its checkpoint and reads only new files."""

from pyspark.sql import DataFrame, SparkSession

from veilframe.accounting.renyi import DELTA
from veilframe.functions.literals import to_ddl
from veilframe.operators.generalize import generalize
from veilframe.operators.local_privacy import UnaryEncoding
from veilframe.plans.census.layout import QUASI_IDENTIFIERS, SENSITIVE
from veilframe.plans.labour.layout import OCCUPATION_SLOTS
from veilframe.plans.labour.occupations import FLIP_PROBABILITY
from veilframe.runtime import resolve_output_folder
from veilframe.sources.tables import stream_table
from veilframe.streaming import (
    anonymous_release,
    budget_monitor,
    report_counts,
    vote_tally,
)
from veilframe.streaming.sinks import await_all


def stream_ldp_counts(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    flip_probability: float = FLIP_PROBABILITY
) -> DataFrame:
    """Aggregate new randomized reports into the occupation estimates for the day they were sent.

    Updates ``daily_estimates`` and appends malformed reports to ``invalid_reports``.
    """
    encoding = UnaryEncoding(OCCUPATION_SLOTS, flip_probability)
    output = resolve_output_folder(spark, output)
    await_all(
        *report_counts.start(
            stream_table(spark, tables, "ldp_reports"), encoding, output
        )
    )
    return report_counts.daily_estimates(output).read(spark)


def stream_vote_tally(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate new predictions into each query's vote counts, ignoring duplicates.

    Updates ``votes``.
    """
    output = resolve_output_folder(spark, output)
    await_all(
        vote_tally.start(stream_table(spark, tables, "teacher_predictions"), output)
    )
    return vote_tally.vote_table(output).read(spark)


def stream_budget_monitor(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    budget: float = 8.0,
    delta: float = DELTA
) -> DataFrame:
    """Apply new privacy charges to each subject's cumulative epsilon and flag days that are over budget.

    Updates ``daily_balances``. A subject whose epsilon cannot be computed is treated as over budget.
    """
    output = resolve_output_folder(spark, output)
    await_all(
        budget_monitor.start(
            stream_table(spark, tables, "privacy_ledger"), output, budget, delta
        )
    )
    return budget_monitor.daily_balances(output).read(spark)


def stream_anonymous_release(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    k: int = 3,
    zip_digits: int = 2,
    age_digits: int = 1
) -> DataFrame:
    """Release new census records as soon as their equivalence class contains at least k records.

    Appends to ``release``, which remains k-anonymous at all times.
    """
    output = resolve_output_folder(spark, output)
    columns = ["zip", "age", "sex", "education", SENSITIVE]
    records = stream_table(spark, tables, "census_people").select("row_id", *columns)
    records = generalize(records, digits={"zip": zip_digits, "age": age_digits})
    await_all(anonymous_release.start(records, columns, QUASI_IDENTIFIERS, k, output))
    return anonymous_release.read_release(spark, output, to_ddl(records, columns))

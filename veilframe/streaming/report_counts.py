"""Daily frequency estimates from a stream of locally randomized reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veilframe.operators.local_privacy import UnaryEncoding, estimate_counts
from veilframe.streaming import sinks
from veilframe.streaming.deduplicate import deduplicate_by_key


def daily_estimates(output: str) -> sinks.UpsertLog:
    """Return the table of frequency estimates per date and slot."""
    schema = "report_date date, slot int, reports bigint, ones bigint, estimate double"
    return sinks.UpsertLog(f"{output}/daily_estimates", ["report_date", "slot"], schema)


def start(
    reports: DataFrame,
    encoding: UnaryEncoding,
    output: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start queries that update :func:`daily_estimates` and append malformed reports to ``invalid_reports``.

    Each report is counted once, on the date it was sent, however late it or its retry arrives. This requires keeping
    one ID per report and one row per date and slot in state.
    """
    is_valid = encoding.is_valid("bits")
    valid_reports = reports.filter(is_valid).select(
        "report_id", F.to_date("sent_at").alias("report_date"), "bits"
    )
    estimates = estimate_counts(
        deduplicate_by_key(valid_reports, "report_id"), ["report_date"], encoding
    )
    quarantine = partial(sinks.append, f"{output}/invalid_reports")
    return [
        sinks.start(
            estimates,
            f"{output}/checkpoints/daily_estimates",
            daily_estimates(output).write,
            interval,
        ),
        sinks.start(
            reports.filter(~is_valid),
            f"{output}/checkpoints/invalid_reports",
            quarantine,
            interval,
        ),
    ]

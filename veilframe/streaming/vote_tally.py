"""Streaming aggregation of teacher predictions into vote counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veilframe.functions.scores import argmax, valid_argmax
from veilframe.operators.voting import CLASSES
from veilframe.streaming import sinks


def vote_table(output: str) -> sinks.UpsertLog:
    """Return the table of each query's ``votes``, ``leader``, and whole seconds from first to last prediction."""
    schema = "ensemble_id bigint, image_id bigint, votes array<int>, leader int, span_seconds bigint"
    return sinks.UpsertLog(f"{output}/votes", ["ensemble_id", "image_id"], schema)


def start(
    predictions: DataFrame,
    output: str,
    num_classes: int = CLASSES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates :func:`vote_table` from valid predictions, handling late and duplicate deliveries.

    The state for each ensemble and image is a set of encoded (teacher, label) votes, bounded by the ensemble size. The
    set ignores duplicates and is partially aggregated before the shuffle, so no separate deduplication is needed.
    """
    table = vote_table(output)
    counts_sql = ", ".join(
        f"size(ballots) - size(array_remove(ballots, {label}))"
        for label in range(num_classes)
    )
    vote_counts = (
        predictions.withColumn(
            "ballot",
            F.col("teacher_no").cast("bigint") * num_classes
            + valid_argmax("probs", num_classes),
        )
        .filter("ballot IS NOT NULL")
        .groupBy(*table.keys)
        .agg(
            F.expr(
                f"transform(collect_set(ballot), ballot -> int(pmod(ballot, {num_classes}))) AS ballots"
            ),
            F.expr(
                "timestampdiff(SECOND, min(scored_at), max(scored_at)) AS span_seconds"
            ),
        )
        .withColumn("votes", F.expr(f"array({counts_sql})"))
        .select(*table.keys, "votes", argmax("votes").alias("leader"), "span_seconds")
    )
    return sinks.start(
        vote_counts, f"{output}/checkpoints/votes", table.write, interval
    )

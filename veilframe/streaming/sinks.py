"""Streaming query helpers and idempotent sinks.

On recovery from a checkpoint, Spark replays an unfinished micro-batch with the same batch ID and input. Each sink
commits a batch ID only once, which gives exactly-once output wherever the query is interrupted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veilframe.runtime import parallelism
from veilframe.sources import store

# Late data is never dropped, so state is never evicted. Store it on disk unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``write_batch``.

    With a trigger ``interval`` such as "1 minute" it keeps running. Otherwise it processes the available data and stops.
    """
    conf = stream.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    settings = STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(parallelism(stream.sparkSession))
    }
    defaults = {
        key: value for key, value in settings.items() if conf.get(key, None) is None
    }
    for key, value in defaults.items():
        conf.set(key, value)
    try:
        return writer.foreachBatch(write_batch).start()
    finally:
        for key in defaults:
            conf.unset(key)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for each query to terminate in turn. If one raises, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append(table: str, batch: DataFrame, number: int) -> None:
    """Append a micro-batch to ``table`` idempotently."""
    if not store.append_batch(batch, table, number):
        # A replayed batch is already stored, but Spark commits its state only if it is recomputed.
        batch.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class UpsertLog:
    """A changelog of each micro-batch's upserts, stored as plain Parquet. Streaming queries never read it back."""

    path: str
    keys: Sequence[str]
    schema: str

    def write(self, changes: DataFrame, number: int) -> None:
        """Upsert the rows of one micro-batch."""
        append(self.path, changes, number)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each combination of ``keys``."""
        changelog = store.read_batches(spark, self.path, self.schema)
        value_columns = changelog.drop(*self.keys, "batch").columns
        return changelog.groupBy(*self.keys).agg(
            *(F.max_by(name, "batch").alias(name) for name in value_columns)
        )

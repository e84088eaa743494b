"""Incremental release of streaming records that is k-anonymous after every micro-batch.

Each equivalence class has a state key (``gate``) under which its rows are buffered until k have arrived. A single
class may dominate a batch, so shuffling all its rows to that key would cause skew. Once a task has sent k rows of a
class to the key, the class is guaranteed to be released in the same micro-batch. The task's remaining rows of that
class therefore bypass the buffer and are spread across stateless salt buckets (``lane``).

Class keys and rows are serialized as JSON, so the state schema is independent of the input columns.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from veilframe.functions.literals import to_ddl
from veilframe.runtime import parallelism
from veilframe.sources import store
from veilframe.streaming import sinks
from veilframe.validation import require_columns, require_positive

_BUCKETS_PER_TASK = 4
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def _assign_state_keys(
    k: int, lanes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Key the first ``k`` rows of each class in an Arrow batch by ``gate``, and salt the rest by ``lane``."""
    for batch in batches:
        class_ids = np.asarray(pc.dictionary_encode(batch["gate"]).indices)
        is_surplus = pd.Series(class_ids).groupby(class_ids).cumcount().to_numpy() >= k
        salt = np.where(is_surplus, 1 + np.arange(batch.num_rows) % lanes, 0)
        yield pa.record_batch(
            {
                "gate": pc.if_else(is_surplus, "", batch["gate"]),
                "lane": salt,
                "row": batch["row"],
            }
        )


def _buffer_or_release_rows(
    k: int, key: tuple[str, int], arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Buffer rows until their class reaches size ``k``, then emit them. An empty buffer marks a released class."""
    _, salt = key
    if salt or state.exists and not state.get[0]:
        yield from (pdf[["row"]] for pdf in arrivals)
        return
    buffered_rows = [
        *(state.get[0] if state.exists else ()),
        *(row for pdf in arrivals for row in pdf["row"]),
    ]
    state.update((buffered_rows if len(buffered_rows) < k else [],))
    if len(buffered_rows) >= k:
        yield pd.DataFrame({"row": buffered_rows})


def enforce_k_anonymity(
    records: DataFrame, columns: Sequence[str], qis: Sequence[str], k: int
) -> DataFrame:
    """Stream ``columns`` of already generalized ``records``, emitting each row once its class has ``k`` rows.

    No other column is ever stored. A retried task must read its records in the same order, as with file sources.
    """
    require_positive(k=k)
    require_columns(records.select(*columns), qis)
    json_df = records.select(
        *(F.to_json(F.struct(*cols), _TIMESTAMP_OPTIONS) for cols in (qis, columns))
    ).toDF("gate", "row")
    num_buckets = _BUCKETS_PER_TASK * parallelism(records.sparkSession)
    return (
        json_df.mapInArrow(
            partial(_assign_state_keys, k, num_buckets),
            "gate string, lane long, row string",
        )
        .groupBy("gate", "lane")
        .applyInPandasWithState(
            partial(_buffer_or_release_rows, k),
            "row string",
            "held_back array<string>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            F.from_json("row", to_ddl(records, columns), _TIMESTAMP_OPTIONS).alias(
                "row"
            )
        )
        .select("row.*")
    )


def start(
    records: DataFrame,
    columns: Sequence[str],
    qis: Sequence[str],
    k: int,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends the output of :func:`enforce_k_anonymity` to the ``release`` table."""
    write_batch = partial(sinks.append, f"{output}/release")
    return sinks.start(
        enforce_k_anonymity(records, columns, qis, k),
        f"{output}/checkpoints/release",
        write_batch,
        interval,
    )


def read_release(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read all rows released so far."""
    return store.read_batches(spark, f"{output}/release", schema).drop("batch")

"""Streaming deduplication that handles arbitrarily late and repeated deliveries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each integer ``key``. There is no watermark, so keys are never evicted from state.

    Unlike batch deduplication, streaming deduplication has no map-side combine, so a retry storm would be shuffled
    to a single task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key]
    )

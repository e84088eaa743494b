"""Aggregate integers by key across the corpus, and return the totals to the chunks that contributed to them.

Each chunk is pre-aggregated by key, so even a hot key produces at most one entry per chunk. Keys are hashes, so range
partitioning them gives evenly sized buckets. Entries are packed into one row per chunk and bucket for the shuffle.
Totals are returned in key order, so the keys themselves do not need to be shuffled back.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from veilframe.llm.arrays import lengths_to_offsets, run_offsets
from veilframe.llm.corpus import checkpoint_and_cleanup, checkpoint_by_key
from veilframe.llm.texts import binary_column, flat_bytes
from veilframe.runtime import parallelism, spread

# Approximate maximum number of entries that a task aggregates at once.
BUCKET_ENTRIES = 2**20
# Target number of rows per chunk in :func:`count_keys`.
CHUNK_ROWS = 2**19
_PARTIAL_SUMS_SCHEMA = "tally long, bucket long, keys binary, sums binary, chunk long"
_TOTALS_SCHEMA = "chunk long, tally long, bucket long, sums binary"


def pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integers as zigzag varints (seven bits per byte), one binary value per pair of adjacent ``offsets``."""
    remaining = (numbers << 1 ^ numbers >> 63).view(np.uint64)
    sizes = np.ones(len(remaining), np.int64)
    multibyte_idx = np.flatnonzero(remaining >= 128)
    sizes[multibyte_idx] = np.searchsorted(
        128 ** np.arange(10, dtype=np.uint64), remaining[multibyte_idx], "right"
    )
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining >= 128
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_column(data, starts[offsets])


def unpack_numbers(column: pa.Array) -> np.ndarray:
    """Decode a column produced by :func:`pack_numbers` into a flat integer array."""
    data = flat_bytes(column)[0]
    positions = np.flatnonzero(data < 128)
    numbers = data[positions].astype(np.uint64)
    pending = np.flatnonzero(data[positions - 1] >= 128)
    while len(pending):
        positions[pending] -= 1
        numbers[pending] = numbers[pending] << 7 | data[positions[pending]] & 127
        pending = pending[data[positions[pending] - 1] >= 128]
    return (numbers >> 1).view(np.int64) ^ -(numbers & 1).view(np.int64)


@dataclass(frozen=True)
class Tally:
    """The sorted distinct ``keys`` of observations in a chunk, and each observation's index into them (``key_of``)."""

    keys: np.ndarray
    key_of: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a tally from one key per observation."""
        return cls(*np.unique(keys, return_inverse=True))

    def select(self, observations: np.ndarray) -> Self:
        """Return the tally for a subset of the observations without sorting again."""
        key_idx = self.key_of[observations]
        used = np.zeros(len(self.keys), bool)
        used[key_idx] = True
        return Tally(self.keys[used], lengths_to_offsets(used)[key_idx])

    def shares(self, number: int, num_buckets: int, *values: np.ndarray) -> pa.Table:
        """Return the partial sums of ``values`` by key, packed one row per bucket and tagged with tally ``number``."""
        sums = np.column_stack(
            [np.bincount(self.key_of, column) for column in values]
        ).astype(np.int64)
        bucket_ids = ((self.keys >> 32) * num_buckets >> 32).view(np.int64)
        offsets = run_offsets(bucket_ids)
        packed = {
            "keys": binary_column(self.keys, 8 * offsets),
            "sums": pack_numbers(sums.ravel(), len(values) * offsets),
        }
        return pa.table(
            {
                "tally": np.full(len(offsets) - 1, number),
                "bucket": bucket_ids[offsets[:-1]],
            }
            | packed
        )

    def look_up(self, totals: pa.Table, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Look up the result for each observation's key in the chunk's ``totals``.

        Also returns a mask of *representative* observations. Each key has exactly one representative across all
        chunks, so counting representatives gives the number of distinct keys.
        """
        tally_totals = totals.filter(np.asarray(totals["tally"]) == number).sort_by(
            "bucket"
        )
        tagged_results = unpack_numbers(tally_totals["sums"].combine_chunks())
        observation_idx = np.empty(len(self.keys), np.intp)
        observation_idx[self.key_of] = np.arange(len(self.key_of))
        is_representative = np.zeros(len(self.key_of), bool)
        is_representative[observation_idx[tagged_results & 1 == 1]] = True
        return (tagged_results >> 1)[self.key_of], is_representative


def _sum_bucket(
    finalize_fn: Callable[..., np.ndarray], rows: pa.Table
) -> tuple[Tally, np.ndarray]:
    """Sum a bucket's entries by key, and return their tally and the finalized result for each key."""
    tally = Tally.of(flat_bytes(rows["keys"].combine_chunks())[0].view(np.uint64))
    sums = unpack_numbers(rows["sums"].combine_chunks()).reshape(len(tally.key_of), -1)
    return tally, finalize_fn(
        *(np.bincount(tally.key_of, column).astype(np.int64) for column in sums.T)
    )


def _compute_bucket_totals(
    finalize_fn: Callable[..., np.ndarray], rows: pa.Table
) -> pa.Table:
    # Sort so that a retried task selects the same representatives.
    rows = rows.sort_by("chunk")
    (tally, results), offsets = _sum_bucket(finalize_fn, rows), lengths_to_offsets(
        np.asarray(pc.binary_length(rows["keys"]))
    )
    # Shift results left by one bit and set the low bit on one entry per key; its chunk selects the representative.
    tagged_results = 2 * results[tally.key_of]
    entry_idx = np.empty(len(results), np.intp)
    entry_idx[tally.key_of] = np.arange(len(tagged_results))
    tagged_results[entry_idx] += 1
    return rows.select(["chunk", "tally", "bucket"]).append_column(
        "sums", pack_numbers(tagged_results, offsets // 8)
    )


def _lookup_bucket_totals(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Like :func:`_compute_bucket_totals`, but look up the results in ``known`` and flag no representatives."""
    data, offsets = flat_bytes(rows["keys"].combine_chunks())
    results = (
        known["result"]
        .take(pc.index_in(data.view(np.int64), known["key"]))
        .fill_null(0)
    )
    packed_results = pack_numbers(2 * np.asarray(results), offsets // 8)
    return rows.select(["chunk", "tally", "bucket"]).append_column(
        "sums", packed_results
    )


class Chunks:
    """Checkpointed chunks and their totals, co-partitioned so that neither needs another shuffle."""

    def __init__(self, rows: DataFrame):
        """Checkpoint one chunk per row; ``entries`` estimates its key count. Rows must be identical across retries."""
        self.stored = checkpoint_by_key(
            rows.withColumn("chunk", F.monotonically_increasing_id()), "chunk"
        )
        num_entries = self.stored.agg(F.sum("entries")).first()[0] or 0
        self._buckets = max(
            math.ceil(num_entries / BUCKET_ENTRIES), parallelism(rows.sparkSession)
        )
        self._totals = []

    def map(
        self, map_fn: Callable[[pa.Table, pa.Table | None], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``map_fn`` to each chunk and its totals, passing ``None`` if no totals have been computed yet."""

        def map_without_totals(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield from map_fn(pa.table(batch[row : row + 1]), None).to_batches()

        if not self._totals:
            return self.stored.mapInArrow(map_without_totals, schema)
        totals_by_chunk = reduce(DataFrame.union, self._totals).groupBy("chunk")
        return (
            self.stored.groupBy("chunk")
            .cogroup(totals_by_chunk)
            .applyInArrow(map_fn, schema)
        )

    def _by_bucket(
        self, partial_sums_fn: Callable[..., pa.Table], num_buckets: int | None = None
    ) -> GroupedData:
        num_buckets = num_buckets or self._buckets

        def compute_partial_sums(chunk: pa.Table, totals: pa.Table | None) -> pa.Table:
            partial_sums = partial_sums_fn(chunk, totals, num_buckets)
            return partial_sums.append_column(
                "chunk", pa.repeat(chunk["chunk"][0], partial_sums.num_rows)
            )

        return spread(
            self.map(compute_partial_sums, _PARTIAL_SUMS_SCHEMA), "bucket"
        ).groupBy("bucket")

    def add_up(
        self,
        partial_sums_fn: Callable[..., pa.Table],
        finalize_fn: Callable[..., np.ndarray] = np.asarray,
    ) -> None:
        """Sum by key across all chunks, apply ``finalize_fn``, and attach to each chunk the results for its keys.

        ``partial_sums_fn`` takes a chunk, its totals so far and the bucket count, and returns its :meth:`Tally.shares`.
        """
        totals_df = self._by_bucket(partial_sums_fn).applyInArrow(
            lambda rows: _compute_bucket_totals(finalize_fn, rows), _TOTALS_SCHEMA
        )
        self._totals.append(checkpoint_by_key(totals_df, "chunk"))

    def tabulate(
        self,
        partial_sums_fn: Callable[..., pa.Table],
        finalize_fn: Callable[..., np.ndarray],
    ) -> DataFrame:
        """Like :meth:`add_up`, but return each ``key`` with a nonzero ``result`` instead of attaching totals."""

        def aggregate_bucket(rows: pa.Table) -> pa.Table:
            tally, results = _sum_bucket(finalize_fn, rows)
            return pa.table(
                {"key": tally.keys.view(np.int64), "result": results}
            ).filter(results != 0)

        return checkpoint_and_cleanup(
            self._by_bucket(partial_sums_fn).applyInArrow(
                aggregate_bucket, "key long, result long"
            )
        )

    def quote(
        self, partial_sums_fn: Callable[..., pa.Table], lookup_df: DataFrame
    ) -> None:
        """Like :meth:`add_up`, but look up the ``result`` for each ``key`` in ``lookup_df``, defaulting to 0.

        The lookup table and the chunks' keys use the same buckets, with the bucket count sized for the larger side.
        """
        num_buckets = max(self._buckets, math.ceil(lookup_df.count() / BUCKET_ENTRIES))
        bucketed_df = lookup_df.selectExpr(
            "key", "result", f"((key >>> 32) * {num_buckets}) >> 32 AS bucket"
        )
        cogrouped = self._by_bucket(partial_sums_fn, num_buckets).cogroup(
            spread(bucketed_df, "bucket").groupBy("bucket")
        )
        self._totals.append(
            checkpoint_by_key(
                cogrouped.applyInArrow(_lookup_bucket_totals, _TOTALS_SCHEMA), "chunk"
            )
        )


def _serialize_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write(rows)
    return pa.record_batch(
        {"entries": [rows.num_rows], "data": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_chunk(chunk: pa.Table) -> tuple[pa.RecordBatch, Tally]:
    rows = pa.ipc.open_stream(chunk["data"][0].as_buffer()).read_next_batch()
    return rows, Tally.of(np.asarray(rows["key"]).view(np.uint64))


def count_keys(
    docs: DataFrame,
    scan_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Chunks:
    """Apply ``scan_fn`` to the documents, store its output in chunks of whole batches, and count each ``key``.

    When most keys are unique, this finds duplicates at a fraction of the cost of a group-by and join.
    """

    def build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, scan_fn(batches)):
            buffer.append(batch)
            if sum(map(len, buffer)) >= CHUNK_ROWS:
                yield _serialize_chunk(buffer)
                buffer = []
        if buffer:
            yield _serialize_chunk(buffer)

    def compute_partial_counts(chunk: pa.Table, _: None, num_buckets: int) -> pa.Table:
        rows, tally = _deserialize_chunk(chunk)
        return tally.shares(0, num_buckets, np.ones(rows.num_rows))

    chunks = Chunks(
        docs.sortWithinPartitions("doc_id").mapInArrow(
            build_chunks, "entries long, data binary"
        )
    )
    chunks.add_up(compute_partial_counts)
    return chunks


def load_rows_with_counts(
    chunk: pa.Table, totals: pa.Table
) -> tuple[pa.RecordBatch, Tally, np.ndarray]:
    """Return a :func:`count_keys` chunk's rows, their key tally, and the corpus-wide count of each row's key."""
    rows, tally = _deserialize_chunk(chunk)
    return rows, tally, tally.look_up(totals, 0)[0]

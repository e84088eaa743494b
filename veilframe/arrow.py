"""Helpers for processing Arrow batches with NumPy, without a Python loop over rows."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array column to a matrix with one row per array."""
    lengths = pc.min_max(pc.list_value_length(column)).as_py()
    if column.null_count or lengths["min"] != lengths["max"]:
        raise ValueError("expected arrays of equal length, none of them null")
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack_rows(column: pa.Array) -> pa.Array:
    """Serialize a column of numeric arrays to a binary column of their raw bytes."""
    values = np.asarray(column.flatten())
    end_offsets = np.cumsum(column.value_lengths())
    byte_offsets = np.append(0, end_offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(column),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_rows(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize a non-empty :func:`pack_rows` column to a matrix. Raise an error if the rows differ in length."""
    fixed_width = column.cast(pa.binary(column[0].as_buffer().size))
    size = fixed_width.type.byte_width
    return np.frombuffer(
        fixed_width.buffers()[1].slice(
            fixed_width.offset * size, len(fixed_width) * size
        ),
        dtype,
    ).reshape(len(fixed_width), -1)


def append_columns(
    batch: pa.RecordBatch, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Return ``batch`` with ``columns`` appended. Matrices become array columns."""
    new_columns = [
        from_matrix(values) if values.ndim == 2 else pa.array(values)
        for values in columns.values()
    ]
    return pa.record_batch(
        [*batch.columns, *new_columns], names=[*batch.schema.names, *columns]
    )


def repeat_row(batch: pa.RecordBatch, row_idx: int, count: int) -> pa.RecordBatch:
    """Return a batch containing ``count`` copies of the row at ``row_idx``."""
    return batch.take(np.full(count, row_idx))


def split_by_key(
    batch: pa.RecordBatch, key_columns: Sequence[str], max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices of consecutive rows with the same key, each with at most ``max_rows`` rows."""
    keys = [batch[column].to_numpy(zero_copy_only=False) for column in key_columns]
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    chunk_size = max_rows or max(batch.num_rows, 1)
    for start, end in zip([0, *boundaries], [*boundaries, batch.num_rows]):
        for offset in range(start, end, chunk_size):
            yield batch.slice(offset, min(chunk_size, end - offset))

"""Convert between Arrow text columns and flat NumPy arrays of bytes, code points or words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from veilframe.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    slice_by_size,
    run_offsets,
)

# Small enough for a kernel's working arrays to fit in the CPU cache.
BLOCK_BYTES = 2**18


@dataclass(frozen=True)
class Words:
    """The flattened words of multiple texts. Text ``i`` contains the words at ``offsets[i]:offsets[i + 1]``."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """Word hashes, computed lazily: hashing costs more than tokenizing and is not needed to count or slice."""
        return hash_spans(self.symbols, self.starts, self.ends)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. Texts are never split, so a larger text gets its own slice."""
    return slice_by_size(np.asarray(pc.binary_length(texts)) + 1, max_bytes)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat bytes and offsets. This is the inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_column(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length columns into one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flat_structs(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into the list lengths and one flat array per field."""
    structs = pc.list_flatten(lists)
    fields = {
        field.name: np.asarray(values)
        for field, values in zip(structs.type, structs.flatten())
    }
    return np.asarray(pc.list_value_length(lists).fill_null(0)), fields


def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's ``spans``, which must be sorted, disjoint byte ranges from ``start`` to ``end``."""
    data, offsets = flat_bytes(texts)
    span_counts, span_fields = flat_structs(spans)
    boundaries = np.column_stack(
        [span_fields["start"], span_fields["end"]]
    ).ravel() + np.repeat(offsets[:-1], 2 * span_counts)
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    cumulative_removed = lengths_to_offsets(span_fields["end"] - span_fields["start"])[
        lengths_to_offsets(span_counts)
    ]
    return binary_column(data[keep_mask], offsets - cumulative_removed)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts, and the offsets of the texts within them."""
    concatenated = flat_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(
        concatenated.encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(np.asarray(pc.utf8_length(texts)))


def translate(
    char_codes: np.ndarray, map_char: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Apply ``map_char`` to every character, calling it only once per distinct character."""
    char_codes = char_codes.astype(np.intp)
    counts = np.bincount(char_codes)
    distinct_codes = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_codes] = [map_char(chr(code)) for code in distinct_codes]
    return lookup_table[char_codes]


def find_words(
    symbols: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    breaks: np.ndarray | int = 0,
) -> Words:
    """Find words as maximal runs of symbols where ``word_mask`` is true, split at text boundaries and ``breaks``."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = continues_word[breaks] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(symbols, starts, ends, np.searchsorted(starts, offsets))


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Word positions are byte offsets, and A-Z is lowercased before hashing."""
    data, offsets = flat_bytes(texts)
    lowercased = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    return find_words(
        lowercased, offsets, (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    )


def with_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield blocks of rows, each paired with the :func:`spaced_words` of its ``text`` column."""
    for batch in batches:
        for block in blocks(batch["text"]):
            yield batch[block], spaced_words(batch["text"][block])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches, and yield each batch with its group offsets.

    Unlike a grouped map, this lets a single vectorized call process many small groups.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = run_offsets(*(np.asarray(batch[key]) for key in keys))
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
        pending = [batch[offsets[-2] :]] if batch.num_rows else []
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])

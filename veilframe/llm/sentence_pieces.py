"""SentencePiece encoding using a lookup table of the corpus's distinct words, and vectorized decoding.

SentencePiece replaces each space with a marker (U+2581) and prepends one to the text. If no piece has a marker after a
non-marker character, pieces cannot cross word boundaries, so a word encodes to the same ids in any context.
"""

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from veilframe.functions.literals import to_ddl
from veilframe.llm.arrays import lengths_to_offsets, slice_by_size
from veilframe.llm.chunk_table import (
    CHUNK_BLOCK_BYTES,
    TABLE_BYTES,
    build_chunk_table,
    split_into_chunks,
)
from veilframe.llm.corpus import select_texts, sanitize_text
from veilframe.llm.texts import binary_column, blocks, flat_bytes, list_column

MARKER = "▁"
_IDS_PER_BLOCK = 2**19
# Extra spaces, a tab, a capital, a ligature and a combining accent: every built-in normalization changes one of them.
_NORMALIZATION_PROBE = " A  \t\N{LATIN SMALL LIGATURE FI} e\N{COMBINING ACUTE ACCENT} "


def _is_utf8(values: pa.Array) -> bool:
    try:
        values.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _pack(ids: pa.ListArray) -> pa.Array:
    data = np.asarray(ids.values).astype("<i4", copy=False).view(np.uint8)
    return binary_column(data, 4 * np.asarray(ids.offsets))


class PieceModel:
    """A SentencePiece model with identity normalization whose pieces never cross word boundaries."""

    def __init__(self, path: str):
        self.processor = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        ids = range(model.vocab_size())
        pieces = [model.id_to_piece(piece_id) for piece_id in ids]
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
            raise ValueError(
                "this model has pieces that cross white space, so words cannot be encoded on their own"
            )
        if model.normalize(
            _NORMALIZATION_PROBE
        ) != MARKER + _NORMALIZATION_PROBE.replace(" ", MARKER):
            raise ValueError(
                "only models with identity normalization and a leading marker are supported"
            )
        self._is_control = np.array([model.is_control(piece_id) for piece_id in ids])
        self._is_marked = np.array([piece.startswith(MARKER) for piece in pieces])
        self._surfaces = pa.array(map(self._surface, ids, pieces), pa.binary())

    def _surface(self, piece_id: int, piece: str) -> bytes:
        if self.processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self.processor.is_control(piece_id) or self.processor.is_unknown(piece_id):
            return self.processor.decode([piece_id]).encode()
        return piece.replace(MARKER, " ").encode()

    @staticmethod
    def split(texts: pa.Array) -> pa.ListArray:
        """Split each text into words. A word is a run of markers, written as spaces, plus the text up to the next."""
        texts = pc.replace_substring(texts.cast(pa.string()), MARKER, " ")
        data, offsets = flat_bytes(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        )
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        return split_into_chunks(data, offsets, is_word_start)

    def segment(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids. Strips the first marker, since SentencePiece adds one to non-empty input."""
        marker_only_ids = [self.processor.piece_to_id(MARKER)]
        stripped_words = (
            pc.utf8_slice_codeunits(words, 1).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = self.processor.encode(stripped_words, num_threads=1)
        return pa.array(
            [ids or marker_only_ids for ids in encoded], pa.list_(pa.int32())
        )

    def decode(self, rows: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null lists are treated as empty, and null ids are skipped."""
        flat_ids, lengths = pc.list_flatten(rows), np.asarray(
            pc.list_value_length(rows).fill_null(0)
        )
        if flat_ids.null_count:
            lengths = np.diff(
                lengths_to_offsets(np.asarray(flat_ids.is_valid()))[
                    lengths_to_offsets(lengths)
                ]
            )
        rows = list_column(flat_ids.drop_null(), lengths_to_offsets(lengths))
        texts = [
            self._join_surfaces(rows[block])
            for block in slice_by_size(lengths, _IDS_PER_BLOCK)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _join_surfaces(self, rows: pa.Array) -> pa.Array:
        """Concatenate the surface forms of each row's pieces and strip the leading marker."""
        ids = np.asarray(pc.list_flatten(rows))
        control_indices = np.flatnonzero(self._is_control[ids])
        ids = np.delete(ids, control_indices)
        row_offsets = lengths_to_offsets(np.asarray(pc.list_value_length(rows)))
        row_offsets -= np.searchsorted(control_indices, row_offsets)
        data, byte_offsets = flat_bytes(self._surfaces.take(ids))
        joined = binary_column(data, byte_offsets[row_offsets])
        # A control id ends a run of byte pieces. Defer to SentencePiece's replacement rules if a run is invalid UTF-8.
        after_control = np.append(data, np.uint8(0))[
            byte_offsets[control_indices - np.arange(len(control_indices))]
        ]
        if (after_control & 0xC0 == 0x80).any() or not _is_utf8(joined):
            return pa.array(
                [self.processor.decode(row) if row else "" for row in rows.to_pylist()],
                pa.string(),
            )
        has_leading_marker = self._is_marked[
            np.append(ids, np.int32(0))[row_offsets[:-1]]
        ]
        return pc.if_else(
            has_leading_marker, pc.binary_replace_slice(joined, 0, 1, b""), joined
        ).view(pa.string())


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    add_begin_and_end: bool = True,
    packed: bool = False,
    round_trip: bool = False,
    table_bytes: int = TABLE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each row's text exactly as the ``sentencepiece`` library does, returning ``doc_id`` and ``ids``.

    Each distinct word in the corpus is tokenized once, and its ids are joined back to the texts by position. See
    :mod:`veilframe.llm.chunk_table` for details, including the ``table_bytes`` limit. The texts are not shuffled.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers that training data loaders can
    memory-map. With ``round_trip``, the same task also decodes the ids into a ``decoded`` column.

    Null or empty texts produce only the BOS and EOS ids, and texts are never truncated. Rows with a null or duplicate
    id are encoded like any other. Other columns are ignored. Empty input returns no rows.
    """
    bos_eos_ids = [model.processor.bos_id(), model.processor.eos_id()]
    if add_begin_and_end and min(bos_eos_ids) < 0:
        raise ValueError("this model has no begin or end id")
    texts = select_texts(docs, id_col, text_col)
    lookup_table = build_chunk_table(
        texts, model.split, model.segment, "array<int>", table_bytes
    )

    def encode_block(block: pa.Array) -> pa.Array:
        words = model.split(block)
        word_ids = lookup_table.join(words.values)
        ids = np.asarray(word_ids.values)
        row_offsets = np.asarray(word_ids.offsets)[np.asarray(words.offsets)]
        if add_begin_and_end:
            ids = np.insert(
                ids, np.repeat(row_offsets, 2)[1:-1], np.tile(bos_eos_ids, len(block))
            )
            row_offsets = row_offsets + 2 * np.arange(len(row_offsets))
        return list_column(ids, row_offsets)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[block]
            for batch in batches
            for block in blocks(batch["text"], CHUNK_BLOCK_BYTES)
        ):
            ids = encode_block(rows["text"])
            columns = {"doc_id": rows["doc_id"], "ids": _pack(ids) if packed else ids}
            yield pa.record_batch(
                columns | {"decoded": model.decode(ids)} if round_trip else columns
            )

    schema = (
        f"{to_ddl(texts, ['doc_id'])}, ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * round_trip
    )
    return texts.withColumn("text", sanitize_text("text")).mapInArrow(
        encode_batches, schema
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token id arrays exactly as SentencePiece does. Null arrays are treated as empty; null ids are skipped."""

    def to_text(rows: pa.Array) -> pa.Array:
        return model.decode(rows)

    return F.arrow_udf(to_text, "string")(ids)

"""Count byte-level BPE tokens by applying merges with a heap and a linked list, without producing token ids."""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from veilframe.llm.arrays import lengths_to_offsets
from veilframe.llm.chunk_table import (
    CHUNK_BLOCK_BYTES,
    TABLE_BYTES,
    build_chunk_table,
    split_into_chunks,
)
from veilframe.llm.corpus import map_texts, select_texts, sanitize_text
from veilframe.llm.texts import flat_bytes

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def count_bpe_tokens(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of tokens in ``word``: its symbol count minus the number of merges.

    Adjacent pairs are kept in a heap ordered by rank and position, and symbols in a doubly linked list, so a word of
    n symbols takes O(n log n) time. Stale pairs invalidated by an earlier merge are skipped when popped.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends, at index -1 and at index len(word).
    symbols = [*word, None]
    prev_indices = list(range(-1, len(word)))
    next_indices = list(range(1, len(word) + 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        num_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return len(word) - num_merges


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        tokenizer.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in tokenizer["added_tokens"]
        ),
    ]
    if any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


class BpeTokenCounter:
    """Count tokens using the merge ranks and special tokens from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(tokenizer)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        # Use the library's own pre-tokenizer, because which characters are letters depends on the Unicode version.
        self._words = ByteLevel(add_prefix_space=False)
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split at guaranteed token boundaries: before a space or around a newline, when a word follows it."""
        data, offsets = flat_bytes(texts)
        word_follows = np.roll(self._starts_word[data], -1)
        word_follows[offsets[offsets > 0] - 1] = False
        line_break = word_follows & (data == ord("\n"))
        return split_into_chunks(
            data,
            offsets,
            word_follows & (data == ord(" ")) | line_break | np.roll(line_break, 1),
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``. Each special token counts as one."""
        parts = self._special.split(text)
        counts = [
            count_bpe_tokens(word, self._ranks)
            for part in parts
            for word, _ in self._words.pre_tokenize_str(part)
        ]
        return sum(counts) + len(parts) - 1

    def count_each(self, chunks: pa.Array) -> pa.Array:
        """Apply :meth:`count` to each value in a column."""
        return pa.array(
            map(self.count, chunks.to_numpy(zero_copy_only=False)), pa.int32()
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    table_bytes: int = TABLE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching the ``tokenizers`` library's counts.

    No BOS or EOS token is added, and a special token within a text counts as one. Counts for frequent words are
    precomputed once for the whole corpus, in a lookup table limited to ``table_bytes``; see
    :mod:`veilframe.llm.chunk_table`. The texts are not shuffled.

    Null or empty texts have no tokens, and words are merged in full regardless of length. Rows with a null or duplicate
    id are counted like any other row. Extra columns are ignored, and empty input returns no rows.
    """
    counter = BpeTokenCounter(tokenizer_path)
    texts = select_texts(docs, id_col, text_col)
    lookup_table = build_chunk_table(
        texts, counter.split, counter.count_each, "int", table_bytes
    )

    def count_block_tokens(block: pa.Array) -> pa.Array:
        chunks = counter.split(block)
        cumulative_counts = lengths_to_offsets(
            np.asarray(lookup_table.join(chunks.values))
        )
        return pa.array(np.diff(cumulative_counts[np.asarray(chunks.offsets)]))

    n_tokens = map_texts(
        sanitize_text("text"), count_block_tokens, "long", CHUNK_BLOCK_BYTES
    )
    return texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )

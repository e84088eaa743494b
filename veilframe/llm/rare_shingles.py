"""Rare-shingle join keys for passages whose MinHash values are too common to identify their source.

This is prefix filtering: a source lacks only a few of a passage's shingles, so it must contain one of the rarest few.
The shingles of these passages are counted across the corpus. A passage whose rarest shingles occur nowhere else has no
source, which prunes nearly all passages that only share a line. Each remaining passage queries by its rarest shingles
and is joined only to the passages that contain them.

A source with repeated shingles has fewer distinct ones, so it may lack a few more. A passage queries by these extra
shingles using a second key type, which matches only such repetitive sources.
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veilframe.llm.arrays import (
    POSITION_BITS,
    POSITION_MASK,
    covered_points,
    hash_runs,
    lengths_to_offsets,
)
from veilframe.llm.compact_windows import PassageScheme
from veilframe.llm.key_totals import Chunks, load_rows_with_counts

_PASSAGES_PER_BATCH = 2**13
_WINDOW_SCHEMA = "key long, content long, doc_id long, start int, end int, asks boolean, offers boolean"
# Index of the query-flag aggregation, which follows the shingle counts.
_QUERIES = 1


class _ShingleChunk:
    """A stored chunk of shingle rows (see :func:`build_rare_shingle_windows`) and its aggregated ``totals``."""

    def __init__(self, scheme: PassageScheme, chunk: pa.Table, totals: pa.Table):
        self._scheme, self._totals = scheme, totals
        self._rows, self._tally, self._counts = load_rows_with_counts(chunk, totals)
        self._keys, self._shared = np.asarray(self._rows["key"]).view(
            np.uint64
        ), np.flatnonzero(self._counts > 1)

    @cached_property
    def _asks(self) -> np.ndarray:
        """Masks of the shingles that unresolved passages query by: one for any source, one for repetitive sources."""
        width = self._scheme.passage_tokens
        slack = self._scheme.slack
        masks = np.zeros((2, len(self._keys)), bool)
        passages = np.flatnonzero(self._rows["is_open"])
        unique_cumsum = lengths_to_offsets(self._counts == 1)
        candidates = passages[
            unique_cumsum[passages + width] - unique_cumsum[passages] <= slack(width, 0)
        ]
        covered = covered_points(candidates, candidates + width)
        freq_ranks = np.zeros(len(self._keys), np.int64)
        sort_keys = (
            np.minimum(self._counts[covered], 2**30) << POSITION_BITS
            | self._tally.key_of[covered]
        )
        freq_ranks[covered] = np.unique(sort_keys, return_inverse=True)[1]
        for starts in np.split(
            candidates, range(_PASSAGES_PER_BATCH, len(candidates), _PASSAGES_PER_BATCH)
        ):
            indices = starts[:, None] + np.arange(width)
            rarest_first = np.sort(freq_ranks[indices] << POSITION_BITS | indices)
            is_first = np.diff(rarest_first >> POSITION_BITS, prepend=-1) > 0
            ranks = np.cumsum(is_first, axis=1) - 1
            in_prefix, in_extended = (
                ranks <= slack(ranks[:, -1:] + 1, min_distinct)
                for min_distinct in (width, 0)
            )
            for mask, selected in zip(masks, (in_prefix, in_extended & ~in_prefix)):
                mask[rarest_first[is_first & selected] & POSITION_MASK] = True
        return masks

    @cached_property
    def _reach(self) -> np.ndarray:
        """For each shingle, the earliest start of a passage that contains it but no earlier occurrence of it."""
        earliest_starts = np.arange(len(self._keys)) - self._scheme.passage_tokens + 1
        by_key = np.sort(
            self._tally.key_of[self._shared] << POSITION_BITS | self._shared
        )
        repeats = np.flatnonzero(np.diff(by_key) < self._scheme.passage_tokens)
        earliest_starts[by_key[repeats + 1] & POSITION_MASK] = (
            by_key[repeats] & POSITION_MASK
        ) + 1
        return earliest_starts

    @cached_property
    def _is_repetitive(self) -> np.ndarray:
        """Mask of the shingles that may belong to a passage containing duplicate shingles."""
        width = self._scheme.passage_tokens
        mask = np.zeros(len(self._keys), bool)
        repeats = np.flatnonzero(self._reach > np.arange(len(mask)) - width + 1)
        mask[
            covered_points(
                *np.clip(
                    [repeats - width + 1, self._reach[repeats] + width - 1],
                    0,
                    len(mask),
                )
            )
        ] = True
        return mask

    def questions(self, num_buckets: int) -> pa.Table:
        """Return this chunk's partial counts of each query type and of repetitive occurrences, per shared shingle."""
        values = (flags[self._shared] for flags in (*self._asks, self._is_repetitive))
        return self._tally.select(self._shared).shares(_QUERIES, num_buckets, *values)

    def windows(self) -> pa.Table:
        """For each occurrence of a queried shingle, return the window of passages where it is the first occurrence."""
        query_flags, _ = self._tally.select(self._shared).look_up(
            self._totals, _QUERIES
        )
        passages = np.flatnonzero(self._rows["is_start"])
        width = self._scheme.passage_tokens
        tables = []
        offsets = np.asarray(self._rows["at"])
        source_masks = [np.ones(len(self._keys), bool), self._is_repetitive]
        for key_type, (is_query, is_source) in enumerate(zip(self._asks, source_masks)):
            idx = self._shared[
                (query_flags >> key_type & 1 == 1)
                & (is_query | is_source)[self._shared]
            ]
            low, high = np.searchsorted(passages, [self._reach[idx], idx + 1])
            idx = idx[low < high]
            first = passages[low[low < high]]
            last = passages[high[low < high] - 1]
            hashes = (
                self._keys[idx] + key_type,
                hash_runs(self._keys, first, last + width),
            )
            columns = [
                self._rows["doc_id"].take(idx),
                offsets[first],
                offsets[last] + 1,
                is_query[idx],
                is_source[idx],
            ]
            columns = [*(values.view(np.int64) for values in hashes), *columns]
            tables.append(
                pa.table(
                    columns,
                    ["key", "content", "doc_id", "start", "end", "asks", "offers"],
                )
            )
        return pa.concat_tables(tables)


def _query_flags(
    of_any: np.ndarray, of_repetitive: np.ndarray, repetitive: np.ndarray
) -> np.ndarray:
    return (of_any > 0) + 2 * ((of_repetitive > 0) & (repetitive > 0))


def build_rare_shingle_windows(shingles: Chunks, scheme: PassageScheme) -> DataFrame:
    """Build shingle-keyed windows that join every unresolved passage to all of its near-duplicates.

    ``shingles`` is the output of :func:`count_keys`. It has one row per shingle of the passages, in order: ``key``,
    ``doc_id``, the word offset (``at``), whether it starts a passage (``is_start``), and whether that passage is
    unresolved (``is_open``).

    Each window has a ``key``, a ``doc_id``, a passage range from ``start`` to ``end``, and a ``content`` hash of those
    passages. ``asks`` marks windows that query for a source, and ``offers`` marks candidate sources.
    """
    load_chunk = partial(_ShingleChunk, scheme)
    shingles.add_up(
        lambda chunk, totals, num_buckets: load_chunk(chunk, totals).questions(
            num_buckets
        ),
        _query_flags,
    )
    return shingles.map(
        lambda chunk, totals: load_chunk(chunk, totals).windows(), _WINDOW_SCHEMA
    )

"""Find an earlier source for each near-duplicate passage in a tile of excerpts, without comparing all pairs.

The search uses prefix filtering: a source can miss only a few of a passage's shingles, so it must contain one of the
rarest few. Only earlier excerpts containing those shingles are checked, earliest first, until one matches or none
remain. Within an excerpt, the passage aligned on the shared shingle is checked first. The other passages are checked
only if the excerpt as a whole contains enough of the shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from veilframe.llm.arrays import (
    GOLDEN_GAMMA,
    POSITION_BITS,
    POSITION_MASK,
    hash_windows,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
)
from veilframe.llm.compact_windows import PassageScheme
from veilframe.llm.texts import spaced_words

_PASSAGES_PER_BATCH = 2**12
_POSTINGS_PER_BATCH = 2**15


class PassageTiles:
    """Inverted index over ``doc_id``, ``excerpt`` and ``origin`` (start word) rows sorted by tile, document and origin."""

    def __init__(
        self, excerpts: pa.RecordBatch, tile_offsets: np.ndarray, scheme: PassageScheme
    ):
        words = spaced_words(excerpts["excerpt"])
        width = scheme.passage_tokens
        self._scheme = scheme
        self._doc_ids = np.asarray(excerpts["doc_id"])
        self._firsts = words.offsets[:-1]
        self._counts = np.diff(words.offsets) - scheme.passage_words + 1
        self._rows = segment_ids(np.diff(words.offsets))
        tile_ids = segment_ids(np.diff(tile_offsets))
        self._places = ranges(np.asarray(excerpts["origin"]), np.diff(words.offsets))

        tokens = hash_windows(words.hashes, scheme.shingle_words)
        tokens += tile_ids[self._rows[: len(tokens)]].view(np.uint64) * GOLDEN_GAMMA
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        token_rows = self._rows[order]
        self._occurrences = order
        # For the token at position i, occurrences[heads[i] : tails[i]] lists its positions in earlier rows.
        self._heads, self._tails, self._previous = np.full((3, len(order)), -1)
        for bounds, runs in (self._heads, run_offsets(tokens)), (
            self._tails,
            run_offsets(tokens, token_rows),
        ):
            bounds[order] = np.repeat(runs[:-1], np.diff(runs))
        self._numbers = 2 * self._heads.astype(np.uint32)
        repeat_indices = np.flatnonzero(tokens[1:] == tokens[:-1])
        earlier = order[repeat_indices]
        later = order[repeat_indices + 1]
        self._previous[later], self._held = (
            earlier,
            self._heads[order] << POSITION_BITS | token_rows,
        )

        # Each pair of successive occurrences of a token within a passage reduces its distinct token count by one.
        within_passage = later - earlier < width
        starts = np.maximum(later[within_passage] - width + 1, 0)
        ends = earlier[within_passage] + 1
        deltas = np.bincount(starts, minlength=len(order)) - np.bincount(
            ends, minlength=len(order)
        )
        self._sizes = width - np.cumsum(deltas)
        sizes = self._sizes[ranges(self._firsts, self._counts)]
        self._least_of_row = np.minimum.reduceat(
            sizes, lengths_to_offsets(self._counts)[:-1]
        )
        self._least_of_tile = np.minimum.reduceat(
            self._least_of_row, tile_offsets[:-1]
        )[tile_ids]

    def _are_near(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        same_doc = (
            self._doc_ids[self._rows[queries]] == self._doc_ids[self._rows[sources]]
        )
        gaps = np.where(
            same_doc,
            self._places[queries] - self._places[sources],
            self._scheme.passage_tokens,
        )
        return self._scheme.share_enough(self._numbers, queries, sources, gaps) & (
            gaps > 0
        )

    def _near_pairs(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the indices of ``queries`` that are similar to any passage in their paired row; indices may repeat."""
        positions = queries[:, None] + np.arange(self._scheme.passage_tokens)
        lookup_keys = self._heads[positions] << POSITION_BITS | rows[:, None]
        is_missing = (
            self._held.take(np.searchsorted(self._held, lookup_keys), mode="clip")
            != lookup_keys
        )
        n_missing = np.count_nonzero(
            is_missing & (self._previous[positions] < queries[:, None]), axis=1
        )
        counts = self._counts[rows] * (
            n_missing
            <= self._scheme.slack(self._sizes[queries], self._least_of_row[rows])
        )
        pairs = segment_ids(counts)
        return pairs[self._are_near(queries[pairs], ranges(self._firsts[rows], counts))]

    def _source_rows(self, queries: np.ndarray, slack: np.ndarray) -> np.ndarray:
        """For each passage in ``queries``, return a row containing a source, or -1 if there is none."""
        positions = queries[:, None] + np.arange(self._scheme.passage_tokens)
        frequencies = np.where(
            self._previous[positions] < queries[:, None],
            self._tails[positions] - self._heads[positions],
            len(self._heads),
        )
        passages, ranks = segment_ids(slack + 1), ranges(0, slack + 1)
        probes = (
            np.sort(frequencies << POSITION_BITS | positions)[passages, ranks]
            & POSITION_MASK
        )
        heads, tails, sources, step = (
            self._heads[probes],
            self._tails[probes],
            np.full(len(queries), -1),
            1,
        )
        probe_offsets = probes - queries[passages]

        def assign_sources(query_ids: np.ndarray, rows: np.ndarray) -> None:
            earliest = run_offsets(query_ids)[:-1]
            sources[query_ids[earliest]] = rows[earliest]

        while len(active := np.flatnonzero((heads < tails) & (sources[passages] < 0))):
            passages, ranks, probe_offsets, heads, tails = (
                column[active]
                for column in (passages, ranks, probe_offsets, heads, tails)
            )
            step = min(step, _POSTINGS_PER_BATCH // len(active) + 1)
            n_postings = np.minimum(tails - heads, step)
            probe_ids = segment_ids(n_postings)
            postings = self._occurrences[ranges(heads, n_postings)]
            query_ids, rows = passages[probe_ids], self._rows[postings]
            # Rows containing a rarer token are covered by that token's probe; any other row lacks all the rarer tokens.
            candidates = np.flatnonzero(
                ranks[probe_ids]
                <= self._scheme.slack(
                    self._sizes[queries[query_ids]], self._least_of_row[rows]
                )
            )
            candidates = candidates[
                np.unique(
                    (query_ids << POSITION_BITS | rows)[candidates], return_index=True
                )[1]
            ]
            query_ids, rows, row_starts = (
                query_ids[candidates],
                rows[candidates],
                self._firsts[rows[candidates]],
            )
            aligned_starts = np.clip(
                postings[candidates] - probe_offsets[probe_ids[candidates]],
                row_starts,
                row_starts + self._counts[rows] - 1,
            )
            matches = self._are_near(queries[query_ids], aligned_starts)
            assign_sources(query_ids[matches], rows[matches])
            query_ids, rows = (
                query_ids[sources[query_ids] < 0],
                rows[sources[query_ids] < 0],
            )
            matches = self._near_pairs(queries[query_ids], rows)
            assign_sources(query_ids[matches], rows[matches])
            heads, step = heads + n_postings, 2 * step
        return sources

    def repeats(
        self, is_query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the document ids, source ids and start words of the duplicate passages in the ``is_query`` rows."""
        queries = ranges(self._firsts[is_query], self._counts[is_query])
        cumulative_unique = lengths_to_offsets(self._previous < 0)
        slack = self._scheme.slack(
            self._sizes[queries], self._least_of_tile[self._rows[queries]]
        )
        candidates = np.flatnonzero(
            cumulative_unique[queries + self._scheme.passage_tokens]
            - cumulative_unique[queries]
            <= slack
        )
        for batch_start in range(0, len(candidates), _PASSAGES_PER_BATCH):
            batch = candidates[batch_start : batch_start + _PASSAGES_PER_BATCH]
            sources = self._source_rows(queries[batch], slack[batch])
            matched = queries[batch][sources >= 0]
            yield self._doc_ids[self._rows[matched]], self._doc_ids[
                sources[sources >= 0]
            ], self._places[matched]

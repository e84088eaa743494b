"""Compact windows (Peng, Wang and Deng 2023): represent the min-hashes of all passages of a text in a few rows.

For a given hash function, the Cartesian tree of a text's token hashes has one node per token. Every token span that
lies within a node's subtree and contains the node has that token as its min-hash, so one *window* represents all such
spans. Only nodes whose subtree can contain a full passage are needed: about two per passage length of text.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from veilframe.llm.arrays import POSITION_BITS, ranges, run_offsets, sliding_argmin

_PASSAGE_BATCH_SIZE = 2**10


def _intersection_and_union_sizes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise set intersection and union sizes of two arrays of even integers. Rows may have duplicates.

    The lowest bit tags the input side, so after one sort a shared value is an adjacent pair differing only in that bit.
    """
    combined = np.hstack([left, right | 1])
    combined.sort(axis=1)
    bit_diffs = combined[:, 1:] ^ combined[:, :-1]
    return (bit_diffs == 1).sum(axis=1, dtype=np.int32), (bit_diffs > 1).sum(
        axis=1, dtype=np.int32
    ) + 1


@dataclass(frozen=True)
class PassageScheme:
    """Parameters and similarity checks for near-duplicate passage detection.

    A passage is ``passage_words`` consecutive words, and its tokens are shingles of ``shingle_words`` words. Words are
    split on ASCII whitespace, and A-Z are lowercased. A passage is a near-duplicate of an earlier one if the Jaccard
    similarity of their token sets reaches ``threshold_percent``. A pair is a candidate if ``agreeing_hashes`` of its
    ``hashes`` min-hashes match. With the defaults, recall is 97% for pairs exactly at the threshold, and a longer
    duplicate can be detected through any of its passages.

    The earlier passage may be in the same document. If the two overlap, only source shingles that start before the
    later passage count; otherwise every passage would match its neighbour. The later passage must then also begin with
    one of those shingles, so that the first of many identical short lines is preserved intact.
    """

    passage_words: int = 50
    shingle_words: int = 5
    threshold_percent: int = 80
    hashes: int = 4
    agreeing_hashes: int = 2

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.passage_words
            or not 1 <= self.agreeing_hashes <= self.hashes
        ):
            raise ValueError(
                "a shingle must fit a passage, and the agreeing hashes must be 1 to all of them"
            )

    @property
    def passage_tokens(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1

    def slack(self, sizes: np.ndarray | int, min_size: np.ndarray | int) -> np.ndarray:
        """Return how many of a passage's distinct tokens a source with at least ``min_size`` of its own may lack."""
        percent = self.threshold_percent
        return sizes - np.maximum(
            -(-percent * sizes // 100),
            -(-percent * (sizes + min_size) // (100 + percent)),
        )

    def are_equal(
        self,
        tokens: np.ndarray,
        target: np.ndarray,
        source: np.ndarray,
        gaps: np.ndarray,
    ) -> np.ndarray:
        """Like :meth:`are_near`, but match only non-overlapping passages with identical tokens."""
        width = self.passage_tokens
        sums = np.append(np.uint64(0), np.cumsum(tokens))
        return (
            sums[target + width] - sums[target] == sums[source + width] - sums[source]
        ) & (gaps >= width)

    def are_near(
        self,
        tokens: np.ndarray,
        target: np.ndarray,
        source: np.ndarray,
        gaps: np.ndarray | None = None,
    ) -> np.ndarray:
        """Check whether each pair of passages starting at token offsets ``target`` and ``source`` are near-duplicates.

        ``gaps`` is the number of tokens of each source that precede its target: at least one, and all by default.
        """
        gaps = np.full(len(target), self.passage_tokens) if gaps is None else gaps
        is_match = self.are_equal(tokens, target, source, gaps)
        if not is_match.all():
            token_ids = 2 * np.unique(tokens, return_inverse=True)[1].astype(np.uint32)
            pending = ~is_match
            is_match[pending] = self.share_enough(
                token_ids, target[pending], source[pending], gaps[pending]
            )
        return is_match

    def share_enough(
        self,
        token_ids: np.ndarray,
        target: np.ndarray,
        source: np.ndarray,
        gaps: np.ndarray,
    ) -> np.ndarray:
        """Like :meth:`are_near`, but for tokens already encoded as even integer ``token_ids``."""
        width = self.passage_tokens
        is_match = np.zeros(len(target), bool)
        passages = sliding_window_view(token_ids, width)
        for batch_start in range(0, len(target), _PASSAGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            targets = passages[target[batch]]
            sources = passages[source[batch]]
            eligible = gaps[batch] >= width
            if not eligible.all():
                sources = np.where(
                    np.arange(width) < gaps[batch, None], sources, sources[:, :1]
                )
                eligible |= (sources == targets[:, :1]).any(axis=1)
            intersection, union = _intersection_and_union_sizes(targets, sources)
            is_match[batch] = eligible & (
                100 * intersection >= self.threshold_percent * union
            )
        return is_match


def _nearest_ancestors(
    ranks: np.ndarray, text_ids: np.ndarray, step: int
) -> np.ndarray:
    """For each node, find the nearest in direction ``step`` that ranks lower or is in another text (pointer jumping)."""
    text_ids = np.append(text_ids, -1)
    pointers = np.arange(len(ranks)) + step
    pending = np.arange(len(ranks))
    while len(pending):
        pending = pending[text_ids[pointers[pending]] == text_ids[pending]]
        pending = pending[ranks[pointers[pending]] > ranks[pending]]
        pointers[pending] = pointers[pointers[pending]]
    return pointers


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the Cartesian tree nodes of each text ``hashes[start:end]`` whose subtrees span at least ``width`` tokens.

    Returns each node's text index, subtree start, token position and subtree end. Each such node, like its ancestors,
    is the minimum of some window of ``width`` tokens, so only the top of the tree needs to be built. On ties, the
    leftmost token is the ancestor.
    """
    minima = sliding_argmin(hashes, width)[
        ranges(starts, np.maximum(ends - starts - width + 1, 0))
    ]
    centres = minima[run_offsets(minima)[:-1]]
    text_ids = np.searchsorted(starts, centres, "right") - 1
    ranks = hashes[centres] >> POSITION_BITS << POSITION_BITS | centres.view(np.uint64)
    left_bounds = np.append(centres, -1)[_nearest_ancestors(ranks, text_ids, -1)] + 1
    right_bounds = np.append(centres, len(hashes))[
        _nearest_ancestors(ranks, text_ids, 1)
    ]
    return (
        text_ids,
        np.maximum(left_bounds, starts[text_ids]),
        centres,
        np.minimum(right_bounds, ends[text_ids]),
    )

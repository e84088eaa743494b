"""Sliding-window SimHash fingerprints, searched with multi-index hashing (Norouzi, Punjani and Fleet 2012)."""

import math
from itertools import accumulate

import numpy as np

from veilframe.llm.arrays import lengths_to_offsets, slice_by_size, ranges

BITS = 64
# Maximum total feature weight per window, since each bit count is stored in one byte.
MAX_FEATURES = 255
_BLOCKS, _BLOCK_VALUES = 4, 2**16
# A table indexes its fingerprints under all neighboring block values if that takes at most this many entries.
TABLE_ENTRIES = 2**20
_PAIRS_PER_BATCH = 2**18


def running_bit_counts(
    features: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return weighted prefix sums of each feature bit, starting at zero. A row packs 64 byte counters into 8 integers.

    The counters overflow into each other, but the difference of two rows is exact up to a weight of ``MAX_FEATURES``.
    """
    bits = (
        np.unpackbits(np.append(np.uint64(0), features).view(np.uint8))
        .view(np.uint64)
        .reshape(-1, 8)
    )
    if weights is not None:
        bits[1:] *= weights[:, None].astype(np.uint64)
    return np.cumsum(bits, axis=0)


def window_fingerprints(
    bit_counts: np.ndarray, width: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the SimHash of each window of ``width`` features: a majority vote per bit, weighted by ``weights``."""
    threshold = width // 2
    if weights is not None:
        weight_cumsum = lengths_to_offsets(weights)
        threshold = ((weight_cumsum[width:] - weight_cumsum[:-width]) // 2).astype(
            np.uint8
        )[:, None]
    return np.packbits(
        (bit_counts[width:] - bit_counts[:-width]).view(np.uint8) > threshold
    ).view(np.uint64)


def radius_for(cosine: float, miss_probability: float) -> int:
    """Return the smallest Hamming radius exceeded with at most ``miss_probability`` at this ``cosine`` similarity.

    Each bit differs independently with probability angle / pi, for the angle between the two windows (Charikar 2002).
    """
    flip_prob = math.acos(cosine) / math.pi
    pmf = (
        math.comb(BITS, bits) * flip_prob**bits * (1 - flip_prob) ** (BITS - bits)
        for bits in range(BITS)
    )
    return sum(cdf < 1 - miss_probability for cdf in accumulate(pmf))


class _BlockTable:
    """A lookup table of fingerprints keyed by one block, matching any block value within ``radius`` bits.

    A small table indexes each fingerprint under all such values, so one probe is enough. A large table probes them all.
    """

    def __init__(self, values: np.ndarray, radius: int):
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius
        ).astype(np.uint16)
        key_masks, self.tried = (
            (masks, masks[:1])
            if len(values) * len(masks) <= TABLE_ENTRIES
            else (masks[:1], masks)
        )
        keys = (values[:, None] ^ key_masks).ravel()
        bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
        self.filled = bucket_sizes > 0
        self.offsets = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self.entries = (np.argsort(keys, kind="stable") // len(key_masks)).astype(
            np.int32
        )


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` of a query.

    Each fingerprint is split into four 16-bit blocks. The per-block radii are chosen so that a pair exceeding all of
    them differs in more than ``radius`` bits, so every matching pair matches in at least one block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T[: radius + 1]
        self._tables = [
            _BlockTable(values, (radius - block_id) // _BLOCKS)
            for block_id, values in enumerate(blocks)
        ]

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. May contain duplicate pairs."""
        pairs = [np.empty((2, 0), np.intp)]
        for block, table in zip(
            queries.view(np.uint16).reshape(-1, _BLOCKS).T, self._tables
        ):
            for probe_keys in ((block ^ mask).astype(np.intp) for mask in table.tried):
                hits = np.flatnonzero(table.filled[probe_keys])
                starts = table.offsets[probe_keys[hits]]
                sizes = table.offsets[1:][probe_keys[hits]] - starts
                for part in slice_by_size(sizes, _PAIRS_PER_BATCH):
                    q_idx = np.repeat(hits[part], sizes[part])
                    fp_idx = table.entries[ranges(starts[part], sizes[part])]
                    distances = np.bitwise_count(
                        queries[q_idx] ^ self._fingerprints.take(fp_idx)
                    )
                    matches = np.flatnonzero(distances <= self._radius)
                    pairs.append(np.stack([q_idx[matches], fp_idx[matches]]))
        return tuple(np.hstack(pairs))

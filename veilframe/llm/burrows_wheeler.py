"""Find repeated substrings of a byte string using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) values of adjacent suffixes are computed in increasing order, by a breadth-first
backward search over suffix array intervals (Beller, Gog, Ohlebusch and Schnattinger 2013). The search stops at the
target length: any boundary still unvisited separates two suffixes whose LCP is at least that length.

The string is treated as cyclic, so it needs no terminator. Callers ignore positions where a match would wrap around.
"""

import numpy as np

from veilframe.llm.arrays import sliding_uint64, run_offsets

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = 2**_POSITION_BITS
_INITIAL_DEPTH = (64 - _POSITION_BITS) // 8


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least their first ``depth`` bytes using prefix doubling."""
    if len(data) > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes can be sorted at once")
    positions = np.arange(len(data), dtype=np.uint64)
    ranks = np.zeros(len(data), np.uint32)
    keys = sliding_uint64(np.resize(data, len(data) + 8))[
        : len(data)
    ].byteswap() >> 8 * (8 - _INITIAL_DEPTH)
    sorted_depth = _INITIAL_DEPTH
    while True:
        packed = keys << _POSITION_BITS | positions
        packed.sort()
        order = (packed & MAX_BYTES - 1).view(np.int64)
        keys = packed >> _POSITION_BITS
        if sorted_depth >= depth:
            return order
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(
            keys[1:] != keys[:-1], dtype=np.uint32
        )
        keys = ranks.astype(np.uint64) << _POSITION_BITS | np.roll(ranks, -sorted_depth)
        sorted_depth *= 2


class BurrowsWheelerTransform:
    """The BWT (the byte preceding each sorted suffix), stored as a wavelet matrix.

    Each level stably sorts the rows by one bit, least significant first. After the last level the rows are sorted by
    byte, so tracing an interval through all levels yields its backward extension by every byte that occurs in it.
    """

    def __init__(self, data: np.ndarray, order: np.ndarray):
        symbols = (
            (np.cumsum(np.bincount(data) > 0) - 1)
            .astype(np.uint8)
            .take(data[order - 1])
        )
        runs = run_offsets(symbols)
        self._run_ends = np.repeat(runs[1:].astype(np.int32), np.diff(runs))
        self._last_to_first = np.empty(len(data), np.int32)
        self._last_to_first[np.argsort(symbols, kind="stable")] = np.arange(
            len(data), dtype=np.int32
        )
        self._zeros_before = []
        for level in range(int(symbols.max()).bit_length()):
            is_zero = symbols & 1 << level == 0
            self._zeros_before.append(
                np.cumsum(np.append(False, is_zero), dtype=np.int32)
            )
            symbols = np.concatenate(
                [symbols.compress(is_zero), symbols.compress(~is_zero)]
            )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-byte backward extensions of the given suffix array intervals."""
        in_one_run = self._run_ends.take(starts) >= ends
        single_run = np.flatnonzero(in_one_run)
        multi_run = np.flatnonzero(~in_one_run)
        mapped_starts = self._last_to_first.take(starts[single_run])
        mapped_ends = mapped_starts + (ends - starts)[single_run]
        starts, ends = starts[multi_run], ends[multi_run]
        for zeros in self._zeros_before:
            low, high = zeros.take(starts), zeros.take(ends)
            starts = np.concatenate([low, zeros[-1] + starts - low])
            ends = np.concatenate([high, zeros[-1] + ends - high])
            (non_empty,) = (starts < ends).nonzero()
            starts, ends = starts[non_empty], ends[non_empty]
        return np.concatenate([mapped_starts, starts]), np.concatenate(
            [mapped_ends, ends]
        )


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``limit``. The first entry is 0."""
    bwt = BurrowsWheelerTransform(data, order)
    lengths = np.full(len(data) + 1, limit, np.min_scalar_type(limit))
    lengths[[0, -1]] = 0
    starts = np.zeros(1, np.int32)
    ends = np.full(1, len(data), np.int32)
    for length in range(limit):
        starts, ends = bwt.extend(starts, ends)
        # Only intervals ending at an unvisited boundary can reveal new ones, so each boundary is visited once.
        unvisited = np.flatnonzero(lengths.take(ends) == limit)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lengths[ends] = length
    return lengths[:-1]


def mark_repeated_starts(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Flag the positions that start a repeated ``length``-byte substring, counting each position ``weights`` times."""
    order = suffix_array(data, length)
    substring_ids = np.cumsum(lcp_array(data, order, length) < length)
    is_repeated = np.empty(len(data), bool)
    is_repeated[order] = (np.bincount(substring_ids, weights[order]) > 1)[substring_ids]
    return is_repeated & (weights > 0)

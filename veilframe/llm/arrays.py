"""Vectorized building blocks for the tasks: ragged arrays, 64-bit hashes and half-open intervals."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Positions in a text fit this many bits, so ``group << POSITION_BITS | position`` puts many texts on one axis.
POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1

Intervals = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The boundaries of consecutive pieces of the given lengths, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of the given lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each piece, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The boundaries of the runs of rows that are equal in all columns."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """The columns with each row once, sorted."""
    order = np.lexsort(columns[::-1])
    order = order[run_offsets(*(column[order] for column in columns))[:-1]]
    return [column[order] for column in columns]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes total at most ``limit``. A larger element gets a slice to itself."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position of a byte array, the eight bytes from there on as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty ``symbols[start:end]``, read eight bytes at a time."""
    if not len(starts):
        return np.empty(0, np.uint64)
    starts, sizes = starts * symbols.itemsize, (ends - starts) * symbols.itemsize
    lanes = (sizes + 7) >> 3
    offsets = lengths_to_offsets(lanes)
    lane = ranges(0, lanes)
    values = sliding_uint64(symbols.view(np.uint8))[np.repeat(starts, lanes) + 8 * lane]
    values[offsets[1:] - 1] <<= (8 * (-sizes & 7)).view(np.uint64)
    return np.add.reduceat(
        mix64(values + (lane + 1).view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    ) + sizes.view(np.uint64)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``hashes[start:end]`` that depends on their order, at a cost that does not grow with the runs."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(int(GOLDEN_GAMMA), sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return (sums[ends] - sums[starts]) * inverses[starts]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes that depends on their order."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return mix64(combined)


class SortedHashes:
    """A sorted array of hashes. They are uniform, so their leading bits tell where to start looking."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        self.missing, self._shift = len(hashes), 64 - bits
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        self._starts = np.searchsorted(
            hashes, np.arange(2**bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash, or ``missing``."""
        positions = self._starts[(hashes >> self._shift).view(np.int64)].astype(np.intp)
        pending = np.flatnonzero(self._hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < hashes[pending]]
        return np.where(self._hashes[positions] == hashes, positions, self.missing)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the least by its upper half; the leftmost in a tie."""
    least = hashes & ~np.uint64(POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & POSITION_MASK).view(np.int64)


def covered(starts: np.ndarray, ends: np.ndarray, at_least: int = 1) -> Intervals:
    """The maximal intervals, in order, whose points all lie in ``at_least`` of the given ones."""
    opens = np.sort(starts)[at_least - 1 :]
    closes = np.sort(ends)[: len(opens)]
    opens, closes = opens[opens < closes], closes[opens < closes]
    gaps = np.ones(len(opens) + 1, bool)
    gaps[1:-1] = opens[1:] > closes[:-1]
    return opens[gaps[:-1]], closes[gaps[1:]]


def covered_points(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The distinct points of some intervals, in order."""
    low, high = covered(starts, ends)
    return ranges(low, high - low)


def intersect_intervals(
    intervals: Intervals, disjoint: Intervals
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join any intervals with sorted, disjoint ones: the index in the former, and the start and end of each overlap."""
    starts, ends = intervals
    first = np.searchsorted(disjoint[1], starts, "right")
    counts = np.searchsorted(disjoint[0], ends, "left") - first
    own = segment_ids(counts)
    other = ranges(first, counts)
    return (
        own,
        np.maximum(starts[own], disjoint[0][other]),
        np.minimum(ends[own], disjoint[1][other]),
    )

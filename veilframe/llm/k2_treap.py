"""A K^2-treap (Brisaboa, de Bernardo, Konow and Navarro 2014) with top-k search over column sums.

The grid is stored as a quadtree. Each cell stores its maximum-weight point and passes the rest to its quadrants, so a
cell's weight is an upper bound for its subtree. The topology takes four bits per cell, weights are delta-encoded
against the parent, and coordinates are stored as offsets within the cell.

A query specifies a set of rows and returns the columns with the largest weight sums over those rows. For a given column
range, each query row has a *path*: the cell where the row intersects the range. The paths descend together, and the
sum of their maxima is an upper bound for every column in the range.
"""

from typing import NamedTuple

import numpy as np

from veilframe.llm.arrays import lengths_to_offsets, segment_ids, ranges, run_offsets

# Each iteration expands the top half of a query's ranges, or this many if that is more.
_MIN_EXPANDED = 8


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit ``i`` of each value to position ``2 * i``, for Morton (Z-order) encoding."""
    values = values.astype(np.int64)
    for width in (16, 8, 4, 2, 1):
        values = (values | values << width) & (2**64 - 1) // (2**width + 1)
    return values


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-int(values.max(initial=0)) - 1))


class _Paths(NamedTuple):
    """Traversal state. A ``pinned`` path found a point on its row in an ancestor ``cell`` and tracks only that point."""

    row: np.ndarray
    cell: np.ndarray
    weight: np.ndarray
    pinned: np.ndarray


class _Ranges(NamedTuple):
    """Ranges of 2^``bits`` columns starting at ``first``, each with an upper ``bound`` on its sums for ``query``."""

    query: np.ndarray
    first: np.ndarray
    bits: np.ndarray
    bound: np.ndarray
    n_paths: np.ndarray


Frontier = tuple[_Ranges, _Paths]


def _take(frontier: Frontier, indices: np.ndarray) -> Frontier:
    spans, paths = frontier
    path_idx = ranges(
        lengths_to_offsets(spans.n_paths)[indices], spans.n_paths[indices]
    )
    return _Ranges(*(field[indices] for field in spans)), _Paths(
        *(field[path_idx] for field in paths)
    )


def _concat_frontiers(*frontiers: Frontier) -> Frontier:
    spans, paths = zip(*frontiers)
    return _Ranges(*map(np.concatenate, zip(*spans))), _Paths(
        *map(np.concatenate, zip(*paths))
    )


class K2Treap:
    """A compact index of weighted grid points, with cells numbered in level order.

    Requires at least one point. Weights must be positive and coordinates distinct.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray):
        self.height = int(max(rows.max(), columns.max(), 1)).bit_length()
        self.maximum = int(weights.max())
        codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        points = np.argsort(codes)
        codes, weights, levels = codes[points], weights[points], []
        parents = np.zeros(1, np.int64)
        parent_weights = np.array([self.maximum])
        first_parent = -1
        for bits in range(self.height, -1, -1):
            if not len(points):
                break
            starts = run_offsets(codes >> 2 * bits)[:-1]
            packed_maxima = np.maximum.reduceat(
                weights * len(codes) + np.arange(len(codes)), starts
            )
            (maxima, max_idx), cells = (
                np.divmod(packed_maxima, len(codes)),
                codes[starts] >> 2 * bits,
            )
            parent = np.searchsorted(parents, cells >> 2)
            local_coords = (axis[points[max_idx]] % 2**bits for axis in (rows, columns))
            levels.append(
                (
                    4 * (first_parent + parent) + (cells & 3),
                    parent_weights[parent] - maxima,
                    *local_coords,
                )
            )
            parents, parent_weights, first_parent = (
                cells,
                maxima,
                first_parent + len(parents),
            )
            codes, weights, points = (
                np.delete(values, max_idx) for values in (codes, weights, points)
            )

        slots, *cell_fields = map(np.concatenate, zip(*levels))
        self._drops, self._rows, self._columns = map(_downcast, cell_fields)
        occupied = np.zeros(32 * (len(slots) // 8 + 1), bool)
        occupied[slots[1:]] = True
        self._shape = np.packbits(occupied, bitorder="little").view(np.uint32)
        self._ranks = lengths_to_offsets(np.bitwise_count(self._shape)).astype(np.int32)

    @property
    def nbytes(self) -> int:
        """Total size of the backing arrays in bytes."""
        return sum(
            array.nbytes
            for array in (
                self._drops,
                self._rows,
                self._columns,
                self._shape,
                self._ranks,
            )
        )

    def _children(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each slot (``4 * cell + quadrant``) has a child, and the child's index (the slot's rank)."""
        word_idx = (slots >> 5).astype(np.intp)
        prefix_bits = self._shape[word_idx] << (31 - (slots & 31)).view(np.uint32)
        return prefix_bits >= 2**31, self._ranks[word_idx] + np.bitwise_count(
            prefix_bits
        )

    def _halves(self, frontier: Frontier) -> list[Frontier]:
        """Split each range into left and right halves, omitting halves that no path reaches."""
        spans, paths = frontier
        span_ids = segment_ids(spans.n_paths)
        cells = paths.cell.astype(np.intp)
        half_width = np.repeat(1 << spans.bits - 1, spans.n_paths)
        on_row = paths.pinned | (self._rows[cells] == paths.row & 2 * half_width - 1)
        on_right = (self._columns[cells] & half_width) != 0
        left_slots = 4 * paths.cell + 2 * ((paths.row & half_width) != 0).view(np.int8)
        halves = []
        for is_right in (False, True):
            has_child, children = self._children(left_slots + is_right)
            # Each path has up to two successors, kept adjacent: the cell's own point and the child quadrant.
            successors = np.flatnonzero(
                np.column_stack(
                    [on_row & (on_right == is_right), has_child & ~paths.pinned]
                )
            )
            path_idx = successors >> 1
            pinned = (successors & 1) == 0
            cell = np.column_stack([paths.cell, children]).ravel()[successors]
            next_paths = _Paths(
                paths.row[path_idx],
                cell,
                paths.weight[path_idx] - self._drops.take(cell) * ~pinned,
                pinned,
            )

            next_span_ids = span_ids[path_idx]
            row_offsets = run_offsets(next_span_ids, next_paths.row)
            span_offsets = run_offsets(next_span_ids[row_offsets[:-1]])
            bounds = np.add.reduceat(
                np.maximum.reduceat(next_paths.weight, row_offsets[:-1]),
                span_offsets[:-1],
            )
            active_ids = next_span_ids[row_offsets[span_offsets[:-1]]]
            bits = spans.bits[active_ids] - 1
            first = spans.first[active_ids] + (is_right << bits)
            halves.append(
                (
                    _Ranges(
                        spans.query[active_ids],
                        first,
                        bits,
                        bounds,
                        np.diff(row_offsets[span_offsets]),
                    ),
                    next_paths,
                )
            )
        return halves

    def best_columns(
        self, rows: np.ndarray, sizes: np.ndarray, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, column, sum) arrays for each query's top ``k`` columns that meet its minimum score.

        Each query's results are sorted by descending sum, with ties broken by lowest column index. ``rows``
        concatenates the distinct rows of each query, and ``sizes`` gives the row count per query. Ranges are expanded
        best-first and pruned once ``k`` individual columns rank ahead of them.
        """
        nonempty_queries = np.flatnonzero(sizes)
        zeros = np.zeros(len(nonempty_queries), np.int32)
        frontier = (
            _Ranges(
                nonempty_queries,
                zeros,
                zeros + self.height,
                sizes[nonempty_queries] * self.maximum,
                sizes[nonempty_queries],
            ),
            _Paths(
                *(
                    np.broadcast_arrays(
                        rows.astype(np.int32),
                        np.int32(0),
                        np.int64(self.maximum),
                        False,
                    )
                )
            ),
        )
        while True:
            spans = frontier[0]
            order = np.flatnonzero(spans.bound >= min_scores[spans.query])
            order = order[
                np.lexsort(
                    (spans.first[order], -spans.bound[order], spans.query[order])
                )
            ]
            queries = spans.query[order]
            is_leaf = spans.bits[order] == 0
            queue_start = np.searchsorted(queries, queries)
            leaf_offsets = lengths_to_offsets(is_leaf)
            leaves_ahead = leaf_offsets[:-1] - leaf_offsets[queue_start]
            active = leaves_ahead < k
            quota = np.maximum(
                np.bincount(queries[active & ~is_leaf], minlength=len(sizes)) // 2,
                _MIN_EXPANDED,
            )
            to_expand = (
                active
                & ~is_leaf
                & (np.arange(len(order)) - queue_start - leaves_ahead < quota[queries])
            )
            if not to_expand.any():
                return (
                    queries[active],
                    spans.first[order[active]],
                    spans.bound[order[active]],
                )
            frontier = _concat_frontiers(
                _take(frontier, order[active & ~to_expand]),
                *self._halves(_take(frontier, order[to_expand]))
            )

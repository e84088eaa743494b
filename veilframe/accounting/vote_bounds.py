"""Vectorized Renyi differential privacy (RDP) and sensitivity bounds for one block of vote histograms.

Privacy accounting covers hundreds of orders, dozens of noise levels and every vote distance. Exploding these would
produce millions of rows per histogram, so each task expands them in NumPy and returns only sums. The bounds follow
Papernot et al. 2018, Theorem 6 and Appendix B. ``ranked`` holds one histogram per row, sorted by descending count.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from veilframe.functions.normal_tail import inverse_log_erfc, log_erfc

# An order is data-independent if the cost of a unanimous vote is within these tolerances of the worst-case cost.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5

# Each grid refinement shrinks the search interval 8x for the knee and 4x for the steepest step. In both cases the
# error decreases with the square of that factor.
_REFINEMENT_GRID = np.linspace(0, 1, 9)[:, None]
_KNEE_ZOOMS, _STEEPEST_ZOOMS = 9, 10


def unanimous_histogram(num_teachers: int, classes: int) -> np.ndarray:
    """Return the histogram in which all teachers agree, which has the lowest privacy cost."""
    return np.array([[num_teachers] + [0] * (classes - 1)])


def log_flip_bound(ranked: np.ndarray, sigma: float) -> np.ndarray:
    """Return ln q for each histogram, where q bounds the probability that noise changes the top class.

    Vote gaps are small integers, so each tail probability is computed once and then looked up.
    """
    gaps = ranked[:, 0] - ranked[:, 1:].T
    log_tails = log_erfc(np.arange(gaps.max(initial=0) + 1) / (2 * sigma)).take(gaps)
    log_max = log_tails.max(axis=0)
    return np.minimum(
        log_max + np.log(np.exp(log_tails - log_max).sum(axis=0) / 2),
        math.log1p(-1 / ranked.shape[1]),
    )


def _rdp_bound_terms(log_q: np.ndarray, sigma: float) -> np.ndarray:
    """Stack the order-independent terms of the data-dependent bound: ln(1 - q), ln a, ln q and ln b."""
    mu = sigma * np.sqrt(-log_q)
    log_no_flip = np.log1p(-np.exp(log_q))
    with np.errstate(divide="ignore"):
        log_a = log_no_flip - np.log1p(-np.exp(-(((mu - 1) / sigma) ** 2)))
    return np.array([log_no_flip, log_a, log_q, (2 * mu + 1) / sigma**2])


def _rdp_bound(terms: np.ndarray, order: np.ndarray | float) -> np.ndarray:
    log_no_flip, log_a, log_q, log_b = terms
    no_flip_term = log_no_flip + (order - 1) * log_a
    flip_term = log_q + (order - 1) * log_b
    # Equivalent to np.logaddexp, which is not vectorized. Clamping the exponent avoids slow subnormal results.
    ratio = np.exp(np.maximum(-np.abs(no_flip_term - flip_term), -700))
    return (np.maximum(no_flip_term, flip_term) + np.log1p(ratio)) / (order - 1)


def query_costs(log_q: np.ndarray, sigma: float, orders: np.ndarray) -> np.ndarray:
    """Return the RDP cost of each histogram (rows) at each of the ascending ``orders`` (columns)."""
    costs = np.tile(orders / sigma**2, (len(log_q), 1))
    mu = sigma * np.sqrt(-log_q)
    with np.errstate(divide="ignore", invalid="ignore"):
        eligible = np.log((mu + 1) / (mu - 1)) <= (2 * mu - 1) / sigma**2
    # The bound improves on the worst case only with strong consensus, and only at orders below mu + 1.
    low_orders = orders[orders < mu[eligible].max(initial=0) + 1]
    if len(low_orders):
        bounds = np.where(
            mu[eligible, None] > low_orders - 1,
            _rdp_bound(_rdp_bound_terms(log_q[eligible, None], sigma), low_orders),
            np.inf,
        )
        costs[eligible, : len(low_orders)] = np.minimum(bounds, low_orders / sigma**2)
    return costs


def is_data_dependent(
    sigma: float, num_teachers: int, classes: int, orders: np.ndarray
) -> np.ndarray:
    """Return, for each order, whether any histogram can cost less than the worst case."""
    max_cost = orders / sigma**2
    (min_cost,) = query_costs(
        log_flip_bound(unanimous_histogram(num_teachers, classes), sigma), sigma, orders
    )
    return max_cost - min_cost > ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * max_cost


class Histograms:
    """A block's ``ranked`` histograms and their frequencies (``copies``), with results cached across noise levels."""

    def __init__(self, ranked: np.ndarray, copies: np.ndarray | None = None) -> None:
        self.ranked, self.copies = ranked, copies

    @cached_property
    def walks(self) -> tuple[np.ndarray, ...]:
        """The row, distance, direction and state index of every step of every walk, plus the distinct states.

        Each histogram has two walks that move one vote at a time. One widens the margin by moving votes from the
        current runner-up to the top class. The other narrows it until the top two are level. Walks overlap heavily,
        so few states remain after deduplication.
        """
        ranked = self.ranked
        other_votes = self.ranked[:, 1:].sum(axis=1)
        other_counts = np.repeat(ranked[None, :, 1:], other_votes.max() + 1, axis=0)
        all_rows = np.arange(len(ranked))
        for previous, current in zip(other_counts, other_counts[1:]):
            current[:] = previous
            current[
                all_rows, previous.shape[1] - 1 - previous[:, ::-1].argmax(axis=1)
            ] -= 1

        walk_steps = []
        for widening, length in (
            (True, other_votes),
            (False, (ranked[:, 0] - ranked[:, 1]) // 2),
        ):
            row, distance = np.nonzero(np.arange(length.max() + 1) <= length[:, None])
            states = ranked[row]
            if widening:
                states[:, 0] += distance
                states[:, 1:] = other_counts[distance, row]
            else:
                states[:, 0] -= distance
                states[:, 1] += distance
            walk_steps.append((row, distance, np.full(len(row), widening), states))
        row, distance, widening, states = map(np.concatenate, zip(*walk_steps))
        _, first_idx, state_idx = np.unique(
            states.view(f"V{states[0].nbytes}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        return row, distance, widening, state_idx, states[first_idx]


class CostCurves:
    """A query's RDP cost as a function of ln q at each order, for one noise level and number of classes.

    Each curve follows the data-dependent bound up to its ``knee`` and equals the worst-case cost beyond it. The
    largest change in cost from one vote, ``steepest_step``, occurs between ``foot`` and ``crest``, and the change
    decreases on either side. Up to an order of about 0.9 * sigma the crest equals the knee, as the published analysis
    assumes. At higher orders the curve flattens before the knee, so the steepest interval is found numerically.
    Pass these four values as ``landmarks`` to avoid recomputing them.
    """

    def __init__(
        self,
        sigma: float,
        classes: int,
        orders: np.ndarray,
        landmarks: np.ndarray | None = None,
    ) -> None:
        self.sigma = sigma
        self.classes = classes
        self.orders = orders
        if landmarks is None:
            landmarks = np.array(
                [knee := self._find_knees(), *self._find_steepest(knee)]
            )
        self.knee, self.foot, self.crest, self.steepest_step = self.landmarks = (
            landmarks
        )

    def _find_steepest(
        self, knee: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ln q endpoints and the cost change of the steepest one-vote step at each order.

        If the curve flattens before the knee, run a grid search over the ``order + 2 * sigma`` votes below it.
        """
        log_scale = math.log((self.classes - 1) / 2)

        def evaluate_step(
            points: np.ndarray, orders: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return ln q and the cost at both ends of the one-vote step up to each point (an erfc argument)."""
            endpoints = log_scale + log_erfc(
                np.array([points + 1 / self.sigma, points])
            )
            return endpoints, _rdp_bound(
                _rdp_bound_terms(endpoints, self.sigma), orders
            )

        knee_x = inverse_log_erfc(knee - log_scale)
        endpoints, (lower, upper) = evaluate_step(
            np.array([knee_x, knee_x + 1e-3 / self.sigma]), self.orders
        )
        endpoints, step = endpoints[:, 0], self.orders / self.sigma**2 - lower[0]
        if len(search_idx := np.flatnonzero(upper[1] - lower[1] > step)):
            orders = self.orders[search_idx]
            columns = np.arange(len(search_idx))
            low = knee_x[search_idx]
            high = knee_x[search_idx] + (orders + 1) / self.sigma + 2
            for _ in range(_STEEPEST_ZOOMS):
                points = low + (high - low) * _REFINEMENT_GRID
                candidates, (lower, upper) = evaluate_step(points, orders)
                best = (upper - lower).argmax(axis=0)
                low, high = points[
                    np.clip([best - 1, best + 1], 0, len(_REFINEMENT_GRID) - 1), columns
                ]
            endpoints[:, search_idx], step[search_idx] = (
                candidates[:, best, columns],
                (upper - lower)[best, columns],
            )
        return *endpoints, step

    def _find_knees(self) -> np.ndarray:
        """Find the ln q at which the data-dependent bound reaches the worst-case cost, for each order.

        The search starts at mu = max(order - 1, 1), where the bound stops being valid.
        """

        def excess_cost(log_q: np.ndarray) -> np.ndarray:
            return (
                _rdp_bound(_rdp_bound_terms(log_q, self.sigma), self.orders)
                - self.orders / self.sigma**2
            )

        min_root = np.maximum(self.orders - 1, 1 + 1e-9) / self.sigma
        low = -((min_root + 4) ** 2)
        high = -(min_root**2)
        columns = np.arange(len(self.orders))
        while (unbracketed := excess_cost(low) >= 0).any():
            low = np.where(unbracketed, 2 * low, low)
        for _ in range(_KNEE_ZOOMS):
            points = low + (high - low) * _REFINEMENT_GRID
            num_below = np.count_nonzero(excess_cost(points[1:-1]) < 0, axis=0)
            low = points[num_below, columns]
            high = points[num_below + 1, columns]
        # A secant step on this narrow bracket doubles the number of correct digits. At high orders the curves touch
        # without crossing.
        f_low = excess_cost(low)
        f_high = excess_cost(high)
        return low + (high - low) * np.divide(
            f_low, f_low - f_high, out=np.ones_like(low), where=f_low * f_high < 0
        )

    def _around(self, log_q: np.ndarray) -> np.ndarray:
        """Return the minimum ln q after changing one vote, ln q itself, and the corresponding maximum."""
        log_scale = math.log((self.classes - 1) / 2)
        x = inverse_log_erfc(log_q - log_scale)
        lower, upper = (
            log_scale + log_erfc(np.maximum(x + shift / self.sigma, 0))
            for shift in (1, -1)
        )
        # Every knee is below ln q = -1, so capping at -1 does not affect the cost.
        return np.array([lower, log_q, np.minimum(upper, -1.0)])

    def _one_vote_above(self, log_q: np.ndarray) -> np.ndarray:
        """Return the largest ln q that changing one vote can reduce to ``log_q``."""
        log_scale = math.log((self.classes - 1) / 2)
        return (
            log_scale
            + log_erfc(
                np.maximum(inverse_log_erfc(log_q - log_scale) - 1 / self.sigma, 0)
            )
            + 1e-9
        )

    def _step(
        self, terms: np.ndarray, order: np.ndarray | float, knee: np.ndarray | float
    ) -> np.ndarray:
        lower, current, upper = np.where(
            terms[2] < knee, _rdp_bound(terms, order), order / self.sigma**2
        )
        return np.maximum(upper - current, current - lower)

    def _steps_on_the_way(
        self, histograms: Histograms
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each order, yield the row, distance and local sensitivity of the states before the steepest interval.

        The worst-case histogram at distance d moves d votes toward the steepest interval, stopping early if it gets
        there. The walks are independent of the noise level and order, which only determine where each walk ends.
        """
        row, distance, widening, state_idx, states = histograms.walks
        log_q = log_flip_bound(states, self.sigma)[state_idx]
        needed_idx = np.flatnonzero(
            np.where(widening, log_q > self.crest.min(), log_q < self.foot.max())
        )
        needed_idx = needed_idx[np.argsort(log_q[needed_idx])]
        row = row[needed_idx]
        distance = distance[needed_idx]
        widening = widening[needed_idx]
        log_q = log_q[needed_idx]
        is_new_value = np.diff(log_q, prepend=-np.inf) > 0
        unique_log_q = log_q[is_new_value]
        inverse_idx = np.cumsum(is_new_value) - 1
        # More than one vote beyond the knee, the curve is flat and the sensitivity is zero.
        cutoffs = np.searchsorted(
            unique_log_q, self._one_vote_above(self.knee), "right"
        )
        terms = _rdp_bound_terms(
            self._around(unique_log_q[: cutoffs.max()]), self.sigma
        )
        for i, order in enumerate(self.orders):
            cost_changes = np.zeros(len(unique_log_q))
            cost_changes[: cutoffs[i]] = self._step(
                terms[..., : cutoffs[i]], order, self.knee[i]
            )
            active_idx = np.flatnonzero(
                widening & (log_q > self.crest[i]) | ~widening & (log_q < self.foot[i])
            )
            yield row[active_idx], distance[active_idx], cost_changes[
                inverse_idx[active_idx]
            ]

    def sensitivities(
        self, histograms: Histograms, num_teachers: int
    ) -> Iterator[np.ndarray]:
        """Yield one matrix per order with each histogram's local sensitivity at distances 0 to ``num_teachers - 1``."""
        for max_change, (row, distance, cost_changes) in zip(
            self.steepest_step, self._steps_on_the_way(histograms)
        ):
            bounds = np.full((len(histograms.ranked), num_teachers), max_change)
            bounds[row, distance] = cost_changes
            yield bounds

    def total_sensitivities(
        self, histograms: Histograms, num_teachers: int
    ) -> Iterator[np.ndarray]:
        """For each order, yield the frequency-weighted sum of :meth:`sensitivities` without building the matrix."""
        for max_change, (row, distance, cost_changes) in zip(
            self.steepest_step, self._steps_on_the_way(histograms)
        ):
            weights = histograms.copies[row]
            num_at_max = histograms.copies.sum() - np.bincount(
                distance, weights, num_teachers
            )
            yield num_at_max * max_change + np.bincount(
                distance, weights * cost_changes, num_teachers
            )

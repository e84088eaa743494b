"""Search strategy for vote noise calibration: choose the next sigmas to evaluate from previous trial results.

Between discontinuities, epsilon approximately follows a power law in sigma. A search therefore interpolates within its
bracket and evaluates a few sigmas around the estimate, falling back to evenly spaced trials only if the estimate
misses. All searches draw their trials from one lattice so that they can share cost curves.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import pyarrow as pa

# A search converges once the relative width of its bracket is below this threshold.
SIGMA_PRECISION = 0.01
# Number of evenly spaced sigmas in a bracket: for the first pass, and for the fallback after an estimate misses.
INITIAL_TRIALS = 2
EVENLY_SPACED_TRIALS = 20
# Offset of the trials around the first estimate, as a fraction of the bracket. Later passes use adjacent points.
ESTIMATE_MARGIN = 0.07
# A peak where epsilon exceeds the worst case has usually ended by this multiple of the worst-case sigma.
PAST_PEAK_FACTOR = 1.15

_TRIAL_TYPE = "struct<sigma double, epsilon double>"
SEARCH_TYPE = f"""struct<target double, tolerance double, floor double, usual double,
    failed {_TRIAL_TYPE}, best {_TRIAL_TYPE}, passes int, trials array<double>>"""


def lattice_sigma(point: int) -> float:
    """Return the sigma at lattice index ``point``.

    The lattice has 100 equal steps up to 1 and 100 per doubling after that, so no step exceeds the search precision.
    """
    return (
        point if point < 100 else (100 + point % 100) * 2 ** (point // 100 - 1)
    ) / 100


def lattice_index(sigma: float) -> int:
    """Return the index of the first lattice point at or above ``sigma``."""
    exponent = max(math.floor(math.log2(sigma)), 0)
    return math.ceil(100 * (exponent + sigma / 2**exponent) - 1e-9)


def _interpolate_lattice_index(low: float, high: float, fraction: float) -> int:
    """Return the lattice index at ``fraction`` of the way from sigma ``low`` to ``high`` on a log scale."""
    return lattice_index(low * (high / low) ** fraction)


@dataclass(frozen=True, order=True)
class Trial:
    """A noise level and the resulting epsilon for a labelling."""

    sigma: float
    epsilon: float


@dataclass
class Search:
    """Search state for one labelling and ``target``, stored in DataFrames as a ``SEARCH_TYPE`` struct.

    The bracket runs from the largest ``failed`` sigma, or ``floor`` if none has failed, to the ``best`` sigma above it.
    The solution is typically near or below the ``usual`` sigma. The search is complete when no ``trials`` are pending.
    """

    target: float
    tolerance: float
    floor: float
    usual: float
    failed: Trial | None
    best: Trial
    passes: int = 0
    trials: Sequence[float] = ()

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> list[Self]:
        """Deserialize the batch's ``search`` column."""
        rows = batch["search"].to_pylist()
        return [
            cls(
                **row
                | {key: row[key] and Trial(**row[key]) for key in ("failed", "best")}
            )
            for row in rows
        ]

    @staticmethod
    def write(searches: Sequence["Search"], batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``batch`` with its ``search`` column replaced by the serialized ``searches``."""
        column = pa.array(map(asdict, searches), batch["search"].type)
        return batch.set_column(
            batch.schema.get_field_index("search"), "search", column
        )

    def advance(self, results: Sequence[Trial] = ()) -> None:
        """Raise ``failed`` and lower ``best`` based on the trial ``results``, then choose the next pass's trials."""
        failures = [trial for trial in results if trial.epsilon > self.target]
        self.failed = max(filter(None, [self.failed, *failures]), default=None)
        lower_bound = self.failed.sigma if self.failed else 0
        self.best = min(
            [self.best, *(trial for trial in results if trial.sigma > lower_bound)]
        )
        sigmas = self._narrower_sigmas() if self.passes else self._first_sigmas()
        self.trials = sorted(
            {sigma for sigma in sigmas if lower_bound < sigma < self.best.sigma}
        )
        self.passes += bool(self.trials)

    def _first_sigmas(self) -> list[float]:
        interior = (
            _interpolate_lattice_index(
                self.floor, self.usual, (step + 1) / (INITIAL_TRIALS + 1)
            )
            for step in range(INITIAL_TRIALS)
        )
        return [
            self.floor,
            self.usual,
            *map(
                lattice_sigma, [*interior, lattice_index(self.usual * PAST_PEAK_FACTOR)]
            ),
        ]

    def _narrower_sigmas(self) -> list[float]:
        """Return sigmas that narrow the bracket, or an empty list once the search has converged.

        The first estimate counts as a miss unless both endpoints have moved to its trials. A later estimate counts as
        a miss if the search has still not converged.
        """
        failed, best = self.failed, self.best
        if not failed or self.target - best.epsilon <= self.tolerance:
            return []
        low = lattice_index(failed.sigma + 0.001)
        high = lattice_index(best.sigma) - 1
        if low > high or best.sigma - failed.sigma <= max(
            failed.sigma * SIGMA_PRECISION + 1e-9, 0.015
        ):
            return []
        fraction = math.log(
            failed.epsilon / (self.target - self.tolerance / 2)
        ) / math.log(failed.epsilon / best.epsilon)
        estimate = _interpolate_lattice_index(failed.sigma, best.sigma, fraction)
        if self.passes == 1:
            points = [
                estimate + sign * math.ceil(ESTIMATE_MARGIN * (high - low) - 1e-9)
                for sign in (-1, 0, 1)
            ]
        else:
            points = list(range(estimate - 2, estimate + 3))
            if self.passes > 2 or not {failed.sigma, best.sigma} <= set(self.trials):
                points += range(
                    low, high + 1, math.ceil((high - low + 1) / EVENLY_SPACED_TRIALS)
                )
        return [lattice_sigma(min(max(point, low), high)) for point in points]

"""Noise mechanisms calibrated to a sensitivity and a privacy budget (Dwork and Roth 2014; Mironov 2017).

Sensitivity is measured between tables that differ by one added or removed row.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.functions import noise
from veilframe.validation import require_delta, require_positive


@dataclass(frozen=True)
class Mechanism:
    """A noise distribution, its scale, and the (epsilon, delta) privacy cost of one release."""

    draw: Callable[[str], str]
    scale: float
    epsilon: float
    delta: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.scale < math.inf:
            raise ValueError("the sensitivity must be finite and not negative")

    def perturb(
        self, value_col: str, cell_cols: Sequence[str], label: object, seed: str | None
    ) -> Column:
        """Add noise to ``value_col``, sampled independently for each cell of the release identified by ``label``.

        The noise key includes the scale, because publishing the same sample at two scales would reveal the true value.
        """
        noise_key = noise.key_sql(
            seed,
            (label, list(cell_cols), self.draw.__name__, float(self.scale)),
            *cell_cols,
        )
        return F.col(value_col) + F.expr(self.draw(noise_key)) * self.scale


def laplace(l1_sensitivity: float, epsilon: float) -> Mechanism:
    """Return a Laplace mechanism for pure epsilon-differential privacy."""
    require_positive(epsilon=epsilon)
    return Mechanism(noise.laplace_sql, l1_sensitivity / epsilon, epsilon)


def gaussian(l2_sensitivity: float, epsilon: float, delta: float) -> Mechanism:
    """Return a Gaussian mechanism for (epsilon, delta)-differential privacy.

    The guarantee is only proven for epsilon up to 1; use :func:`renyi` for larger budgets.
    """
    if not 0 < epsilon <= 1:
        raise ValueError(
            f"the Gaussian mechanism needs an epsilon in (0, 1], got {epsilon}"
        )
    require_delta(delta)
    stddev = l2_sensitivity * math.sqrt(2 * math.log(1.25 / delta)) / epsilon
    return Mechanism(noise.gaussian_sql, stddev, epsilon, delta)


def renyi(
    l2_sensitivity: float, order: float, budget: float, delta: float
) -> Mechanism:
    """Return a Gaussian mechanism for (order, budget)-Rényi differential privacy.

    Its ``epsilon`` is the equivalent privacy cost at ``delta``.
    """
    require_positive(budget=budget)
    require_delta(delta)
    if not 1 < order < math.inf:
        raise ValueError(f"the Rényi order must be finite and above 1, got {order}")
    stddev = l2_sensitivity * math.sqrt(order / (2 * budget))
    return Mechanism(
        noise.gaussian_sql, stddev, budget + math.log(1 / delta) / (order - 1), delta
    )

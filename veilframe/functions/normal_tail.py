"""An underflow-safe form of the complementary error function, which neither Spark nor NumPy provides.

For x >= 0, the scaled function erfcx(x) = exp(x^2) * erfc(x) is smooth in t = 2 / (2 + x) on all of (0, 1], so a
single polynomial in t approximates it to 13 digits, and ln erfc(x) = ln erfcx(x) - x^2.
"""

import math
from functools import reduce

import numpy as np
from numpy.polynomial import Chebyshev, Polynomial

from veilframe.functions.literals import number_sql

_DEGREE = 20


def _exact_erfcx(x: float) -> float:
    if x < 5:
        return math.exp(x * x) * math.erfc(x)
    continued_fraction = reduce(lambda acc, k: x + k / 2 / acc, range(60, 0, -1), x)
    return 1 / (math.sqrt(math.pi) * continued_fraction)


def _fit_coefficients() -> list[float]:
    """Fit a polynomial in t to erfcx(x) / t and return its coefficients, highest degree first."""
    interpolant = Chebyshev.interpolate(
        np.vectorize(lambda t: _exact_erfcx(2 / t - 2) / t), _DEGREE, domain=[0, 1]
    )
    return interpolant.convert(kind=Polynomial).coef[::-1].tolist()


_COEFFICIENTS = _fit_coefficients()


def erfcx_sql(t: str) -> str:
    """Return SQL for erfcx(x), where ``t`` names a column or lambda variable that holds 2 / (2 + x)."""
    return reduce(
        lambda acc, coefficient: f"({acc} + {number_sql(coefficient)}) * {t}",
        _COEFFICIENTS,
        "0D",
    )


def _erfcx(x: np.ndarray) -> np.ndarray:
    t = 2 / (2 + x)
    value = np.zeros_like(t)
    for coefficient in _COEFFICIENTS:
        value += coefficient
        value *= t
    return value


def log_erfc(x: np.ndarray) -> np.ndarray:
    """Compute ln erfc(x) for x >= 0."""
    return np.log(_erfcx(x)) - x * x


def inverse_log_erfc(y: np.ndarray) -> np.ndarray:
    """Solve ln erfc(x) = y for x >= 0 using Newton's method. Requires y <= 0."""
    x = np.sqrt(np.maximum(-y - np.log1p(-2 * y) / 2, 0))
    for _ in range(3):
        erfcx = _erfcx(x)
        x = x + (np.log(erfcx) - x * x - y) * erfcx * (math.sqrt(math.pi) / 2)
    return x

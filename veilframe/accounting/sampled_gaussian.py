"""Privacy accounting for DP-SGD with the sampled Gaussian mechanism (Mironov, Talwar and Zhang 2019).

A step that samples each example with probability r, and adds noise of z times the clipping norm, costs

    ln(sum over k of C(order, k)·(1 - r)^(order - k)·r^k·exp((k² - k) / (2z²))) / (order - 1)

at an integer order. Both public functions return column expressions over a table of training settings.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.accounting.renyi import DELTA
from veilframe.validation import require_delta

MAX_ORDER = 511
NOISE_PRECISION = 2e-4

_SETTINGS_PER_CHUNK = 256
_LOG_FACTORIAL = np.array([math.lgamma(n + 1) for n in range(MAX_ORDER + 1)])


def _epsilon_at_order(
    order: np.ndarray,
    rate: np.ndarray,
    steps: np.ndarray,
    noise: np.ndarray,
    delta: float,
) -> np.ndarray:
    # The binomial weights sum to 1. Sum only the excess over 1 to preserve precision when the per-step cost is tiny.
    k = np.arange(2, order.max() + 1)
    order_minus_k = np.maximum(order[:, None] - k, 0)
    exponent = (k * k - k) / (2 * noise[:, None] ** 2)
    log_unsampled = np.log1p(-rate, out=np.full(len(rate), -1e300), where=rate < 1)
    log_terms = (
        _LOG_FACTORIAL[order, None] - _LOG_FACTORIAL[k] - _LOG_FACTORIAL[order_minus_k]
    )
    log_terms += (
        k * np.log(rate)[:, None]
        + order_minus_k * log_unsampled[:, None]
        + exponent
        + np.log(-np.expm1(-exponent))
    )
    log_terms[k > order[:, None]] = -np.inf
    max_log_term = log_terms.max(axis=1)
    log_excess = max_log_term + np.log(
        np.exp(log_terms - max_log_term[:, None]).sum(axis=1)
    )
    return (steps * np.logaddexp(0, log_excess) + math.log(1 / delta)) / (order - 1)


def _min_epsilon(
    rate: np.ndarray, steps: np.ndarray, noise: np.ndarray, delta: float
) -> np.ndarray:
    """Minimize epsilon over the orders by binary search. It is unimodal: a convex function divided by (order - 1)."""
    low = np.full(len(rate), 2)
    high = np.full(len(rate), MAX_ORDER)
    while (low < high).any():
        mid = np.minimum((low + high) // 2, MAX_ORDER - 1)
        eps_mid, eps_next = (
            _epsilon_at_order(order, rate, steps, noise, delta)
            for order in (mid, mid + 1)
        )
        low = np.where(eps_next < eps_mid, mid + 1, low)
        high = np.where(eps_next < eps_mid, high, mid)
    return _epsilon_at_order(low, rate, steps, noise, delta)


def _search_noise_multiplier(
    rate: np.ndarray, steps: np.ndarray, target: np.ndarray, delta: float
) -> np.ndarray:
    orders = np.arange(2, MAX_ORDER + 1)
    max_rdp_slope = (
        (target[:, None] - math.log(1 / delta) / (orders - 1)) / orders
    ).max(axis=1)
    # Subsampling never increases the cost, so the closed-form full-batch noise is an upper bound.
    high = np.sqrt(steps / (2 * np.where(max_rdp_slope > 0, max_rdp_slope, np.nan))) * (
        1 + 1e-9
    )
    low = np.where(rate < 1, 0, high)
    while (unconverged := high > low * (1 + NOISE_PRECISION)).any():
        mid = np.where(low > 0, np.sqrt(low * high), high / 8)[unconverged]
        meets_target = (
            _min_epsilon(rate[unconverged], steps[unconverged], mid, delta)
            <= target[unconverged]
        )
        high[unconverged] = np.where(meets_target, mid, high[unconverged])
        low[unconverged] = np.where(meets_target, low[unconverged], mid)
    return high


def _apply_solver_udf(solver, delta: float, *columns: str | Column) -> Column:
    require_delta(delta)

    @F.pandas_udf("double")
    def sampled_gaussian(
        rate: pd.Series, steps: pd.Series, noise_or_target: pd.Series
    ) -> pd.Series:
        settings = np.stack(
            [
                column.to_numpy(dtype=float, na_value=np.nan)
                for column in (rate, steps, noise_or_target)
            ]
        )
        valid_indices = np.flatnonzero(
            ((settings > 0) & (settings < np.inf)).all(axis=0) & (settings[0] <= 1)
        )
        result = np.full(len(rate), np.nan)
        for start in range(0, len(valid_indices), _SETTINGS_PER_CHUNK):
            chunk_indices = valid_indices[start : start + _SETTINGS_PER_CHUNK]
            result[chunk_indices] = solver(*settings[:, chunk_indices], delta)
        return pd.Series(result)

    return sampled_gaussian(*columns)


def epsilon_spent(
    rate: str | Column, steps: str | Column, noise: str | Column, delta: float = DELTA
) -> Column:
    """Return epsilon after ``steps`` steps at the best integer order from 2 to 511, or null for invalid settings."""
    return _apply_solver_udf(_min_epsilon, delta, rate, steps, noise)


def min_noise_multiplier(
    rate: str | Column, steps: str | Column, target: str | Column, delta: float = DELTA
) -> Column:
    """Return the smallest noise multiplier that meets the ``target`` epsilon, or null if the target is unreachable.

    The result is within 0.02% of the true minimum and never below it.
    """
    return _apply_solver_udf(_search_noise_multiplier, delta, rate, steps, target)

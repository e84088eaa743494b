"""Argument validation that fails before any data is read or any privacy budget is spent."""

import math
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ValueError if any of ``columns`` is missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"the table lacks the columns {missing}; it has {df.columns}")


def require_positive(**values: float | None) -> None:
    """Raise ValueError unless every value is positive and finite. None is treated as unset and skipped."""
    for name, value in values.items():
        if value is not None and not 0 < value < math.inf:
            raise ValueError(f"{name} must be positive and finite, got {value}")


def require_delta(delta: float) -> None:
    """Raise ValueError if the failure probability ``delta`` is outside (0, 1)."""
    if not 0 < delta < 1:
        raise ValueError(f"delta must lie strictly between 0 and 1, got {delta}")


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ValueError if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"unknown {name} {value!r}; choose from {sorted(choices)}")

"""Column expressions for generalizing numeric and categorical values."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.functions.literals import as_column

MASK = "*"
MAX_DIGITS = 18  # 10^18 is the largest power of ten that fits in a bigint.


def zero_digits(column: str | Column, digits: int) -> Column:
    """Zero an integer's last ``digits`` digits, rounding toward zero: with 2, 47401 -> 47400 and -20417 -> -20400."""
    if digits < 0:
        raise ValueError(f"digits must not be negative, got {digits}")
    value = as_column(column)
    return value * 0 if digits > MAX_DIGITS else value - value % 10**digits


def floor_divide(column: str | Column, divisor: int) -> Column:
    """Divide an integer by ``divisor``, rounding down. Unlike ``floor(a / b)``, this is exact for 64-bit values."""
    value = as_column(column)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def truncate_to_band(column: str | Column, digits: int) -> Column:
    """Floor a number and zero its last ``digits`` digits. Return null if it is not finite or overflows a bigint."""
    value = as_column(column)
    return F.when(
        (value >= -(2.0**63)) & (value < 2.0**63), zero_digits(F.floor(value), digits)
    )


def binarize_by_ordinal(
    category: str | Column,
    ordinal: str | Column,
    threshold: int,
    low_label: str,
    high_label: str,
) -> Column:
    """Map a category to one of two labels by thresholding its ordinal. Leave it unchanged if the ordinal is null."""
    rank = as_column(ordinal)
    return (
        F.when(rank < threshold, low_label)
        .when(rank >= threshold, high_label)
        .otherwise(as_column(category))
    )


def merge_categories(
    column: str | Column, groups: Mapping[str, Collection[str]], default: str
) -> Column:
    """Map each value to the label of the group that contains it. Nulls and unmatched values map to ``default``."""
    value = as_column(column)
    label_exprs = [
        F.when(value.isin(*members), label) for label, members in groups.items()
    ]
    return F.coalesce(*label_exprs, F.lit(default))

"""Randomized response by symmetric unary encoding (Wang et al. 2017).

A respondent one-hot encodes a code and flips every bit with a known probability, so the collector never sees a
true value but can still estimate the frequency of each code.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.noise import bernoulli_digits_sql, bernoulli_sql, key_sql
from veilframe.validation import require_positive


@dataclass(frozen=True)
class UnaryEncoding:
    """One-hot encoding with ``slots`` bits, each flipped with ``flip_probability``. Null codes also map to slot 0."""

    slots: int
    flip_probability: float

    def __post_init__(self) -> None:
        require_positive(slots=self.slots)
        if not 0 <= self.flip_probability <= 1:
            raise ValueError(
                f"the flip probability must lie in [0, 1], got {self.flip_probability}"
            )
        if self.flip_probability == 0.5:
            raise ValueError(
                "reports flipped with probability 0.5 carry no information and cannot be decoded"
            )

    @property
    def epsilon(self) -> float:
        """The local differential privacy cost of one report, given that any two encoded codes differ in two bits."""
        flip_prob = self.flip_probability
        return (
            2 * abs(math.log((1 - flip_prob) / flip_prob))
            if 0 < flip_prob < 1
            else math.inf
        )

    def slot(self, code_col: str) -> Column:
        """Return the slot index for a code, or null if the code is out of range."""
        slot = F.coalesce(F.col(code_col), F.lit(0))
        return F.when(slot.between(0, self.slots - 1), slot)

    def is_valid(self, bits_col: str) -> Column:
        """Return whether a report has the expected length and contains only zeros and ones."""
        # array_contains returns null for an array with a null element, which array_min and array_max would skip.
        is_binary = (
            (F.array_min(bits_col) >= 0)
            & (F.array_max(bits_col) <= 1)
            & ~F.array_contains(bits_col, 2)
        )
        return F.coalesce((F.size(bits_col) == self.slots) & is_binary, F.lit(False))

    def estimate(self, ones_col: str, reports_col: str) -> Column:
        """Return an unbiased estimate of a slot's respondent count. It is not clamped, so it may be negative."""
        flip_prob = self.flip_probability
        return (F.col(ones_col) - F.col(reports_col) * flip_prob) / (1 - 2 * flip_prob)


def randomize(
    df: DataFrame,
    key: str,
    code_col: str,
    encoding: UnaryEncoding,
    seed: str | None = None,
) -> DataFrame:
    """Add each respondent's randomized report as ``bits``, which is null if the code is out of range."""
    flips = [
        bernoulli_sql("_digits", encoding.flip_probability, slot)
        for slot in range(encoding.slots)
    ]
    bits = [f"(_slot = {slot}) != {flip}" for slot, flip in enumerate(flips)]
    temp_cols = {
        "_digits": F.expr(
            bernoulli_digits_sql(
                key_sql(seed, ("report", code_col, encoding), key), encoding.slots
            )
        ),
        "_slot": F.coalesce(encoding.slot(code_col), F.lit(-1)),
    }
    report = F.expr(
        f"if(_slot < 0, NULL, CAST(array({', '.join(bits)}) AS array<int>))"
    )
    return df.withColumns(temp_cols).withColumn("bits", report).drop(*temp_cols)


def estimate_counts(
    reports: DataFrame, group_cols: Sequence[str], encoding: UnaryEncoding
) -> DataFrame:
    """Count ``reports`` and set bits (``ones``) per group and ``slot``, and add an ``estimate`` of the true count.

    The input must have one row of valid ``bits`` per respondent and may be a streaming DataFrame.
    """
    return (
        reports.select(*group_cols, F.posexplode("bits").alias("slot", "bit"))
        .groupBy(*group_cols, "slot")
        .agg(F.count("*").alias("reports"), F.sum("bit").alias("ones"))
        .withColumn("estimate", F.round(encoding.estimate("ones", "reports"), 6))
    )

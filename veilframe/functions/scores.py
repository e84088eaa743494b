"""Expressions over numeric arrays, mainly scores and vote counts indexed by class from 0."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(scores: str | Column) -> Column:
    """Return the zero-based index of the largest score, breaking ties by lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def valid_argmax(scores: str | Column, num_classes: int) -> Column:
    """Return :func:`argmax` if there are exactly ``num_classes`` scores and none is null or NaN, otherwise null."""
    # array_contains returns true if the array contains NaN, and otherwise null if it contains a null.
    all_valid = ~F.array_contains(scores, F.lit(math.nan).cast("float"))
    return F.when((F.size(scores) == num_classes) & all_valid, argmax(scores))


def margin(votes: str | Column) -> Column:
    """Return the difference between the two highest vote counts, which is 0 for a tie."""
    sorted_votes = F.sort_array(votes, asc=False)
    return sorted_votes[0] - sorted_votes[1]


def vote_total(votes: str | Column) -> Column:
    """Return the total number of votes."""
    return F.aggregate(votes, F.lit(0), lambda acc, count: acc + count.cast("int"))


def count_below_sql(boundaries: str, value: str) -> str:
    """Return SQL that counts the ascending ``boundaries`` below ``value``.

    Avoids higher-order functions, which do not support code generation.
    """
    return f"int(array_position(sort_array(array_append({boundaries}, {value})), {value}) - 1)"

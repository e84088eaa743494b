"""Per-column policies that remove identifiers and generalize quasi-identifiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from veilframe.functions.coarsen import MASK, zero_digits
from veilframe.validation import require_columns


def drop_identifiers(df: DataFrame, identifiers: Sequence[str]) -> DataFrame:
    """Drop direct identifiers. Unlike ``DataFrame.drop``, raise on unknown columns so that a typo cannot leak data."""
    require_columns(df, identifiers)
    return df.drop(*identifiers)


def require_integers(df: DataFrame, columns: Sequence[str]) -> None:
    """Validate that ``columns`` exist and have an integer type, as required for zeroing digits."""
    require_columns(df, columns)
    for column in columns:
        if not isinstance(df.schema[column].dataType, IntegralType):
            raise ValueError(
                f"digits can be zeroed in integer columns only, and {column} is not one"
            )


def generalize(
    df: DataFrame,
    *,
    drop: Sequence[str] = (),
    digits: Mapping[str, int] | None = None,
    mask: Sequence[str] = (),
) -> DataFrame:
    """Drop the ``drop`` columns, zero the last ``digits`` of integer columns and set the ``mask`` columns to ``*``."""
    digits = digits or {}
    require_integers(df, list(digits))
    require_columns(df, mask)
    generalized_cols = {
        column: zero_digits(column, count) for column, count in digits.items()
    }
    return drop_identifiers(
        df.withColumns(generalized_cols | dict.fromkeys(mask, F.lit(MASK))), drop
    )


def generalize_by_hierarchy(
    df: DataFrame, column: str, hierarchy: DataFrame, child: str, parent: str
) -> DataFrame:
    """Replace ``column`` with its parent from a lookup table with one row per child; unmatched values become null.

    No join hint is needed: Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed
    partitions.
    """
    lookup = hierarchy.select(
        F.col(child).alias(column), F.col(parent).alias("_parent")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.col("_parent"))
        .select(*df.columns)
    )


def limit_by_key(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by the unique ``key``, regardless of partitioning or storage order."""
    return df.orderBy(key).limit(num_rows)

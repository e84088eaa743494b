"""Helpers for converting column names and literals to Spark expressions."""

from collections.abc import Iterable, Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(column: str | Column) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def to_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the DDL schema string for the given columns of ``df``."""
    dtypes = dict(df.dtypes)
    return ", ".join(f"{quoted(column)} {dtypes[column]}" for column in columns)


def number_sql(value: float) -> str:
    """Format a number as a SQL literal. Floats get the ``D`` suffix so that Spark does not parse them as decimals."""
    return str(value) if isinstance(value, Integral) else f"{float(value)!r}D"


def array_sql(values: Iterable[float]) -> str:
    """Format numbers as a SQL array literal."""
    return f"array({', '.join(map(number_sql, values))})"


def number_array(values: Iterable[float]) -> Column:
    """Build a literal array column with a single JVM call instead of one per element."""
    return F.expr(array_sql(values))


def explode_grid(values: Iterable[float]) -> Column:
    """Repeat every row once per distinct value of a fixed parameter grid."""
    return F.explode(number_array(dict.fromkeys(values)))

"""Data profiling statistics that help a data owner decide what is safe to publish."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from veilframe.functions.literals import quoted
from veilframe.operators import classes
from veilframe.validation import require_columns

_CATEGORY_SQL_TYPES = {"whole": "bigint", "fraction": "double", "text": "string"}


def _type_category(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "fraction" if isinstance(data_type, NumericType) else "text"


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts, min and max as strings, and the numeric mean per ``column_name``.

    Values are unpivoted into one column per type category and then counted, so all columns share a scan and a shuffle.
    """
    require_columns(df, columns)

    def to_typed_struct(index: int, column: str) -> Column:
        category = _type_category(df.schema[column].dataType)
        values = dict.fromkeys(_CATEGORY_SQL_TYPES, "NULL") | {category: quoted(column)}
        fields = [
            f"CAST({values[name]} AS {sql_type}) AS {name}"
            for name, sql_type in _CATEGORY_SQL_TYPES.items()
        ]
        return F.expr(f"struct({index} AS view, {', '.join(fields)})")

    unpivoted_df = df.select(
        F.inline(
            F.array(*[to_typed_struct(i, column) for i, column in enumerate(columns)])
        )
    )
    value_counts = classes.class_sizes(unpivoted_df, unpivoted_df.columns).withColumn(
        "missing", F.expr("whole IS NULL AND fraction IS NULL AND text IS NULL")
    )
    return classes.summarize_views(
        value_counts,
        {column: [column] for column in columns},
        "coalesce(sum(n), 0) AS total_rows",
        "sum(if(missing, n, 0)) AS null_rows",
        "count_if(NOT missing) AS distinct_values",
        "coalesce(string(min(whole)), string(min(fraction)), min(text)) AS min_value",
        "coalesce(string(max(whole)), string(max(fraction)), max(text)) AS max_value",
        "try_divide(coalesce(double(sum(CAST(whole AS decimal(19, 0)) * n)), sum(fraction * n)), "
        "sum(if(missing, 0, n))) AS mean",
    ).withColumnRenamed("view", "column_name")


def nested_group_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Roll up counts and the ``mean`` of ``value_col`` over every non-empty prefix of ``group_cols``.

    ``depth`` is the prefix length, and ``single_person`` flags a mean computed from only one person's value.
    """
    require_columns(df, [*group_cols, value_col])
    grouping_sets = [
        list(group_cols[:depth]) for depth in range(1, len(group_cols) + 1)
    ]
    return (
        df.groupingSets(grouping_sets, *group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("n"),
            F.count(value_col).alias("n_values"),
            F.avg(value_col).alias("mean"),
        )
        .select(
            "depth",
            *group_cols,
            "n",
            "n_values",
            "mean",
            F.expr("n_values = 1 AS single_person"),
        )
    )

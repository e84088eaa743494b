"""Equivalence classes: groups of rows with the same quasi-identifier values.

Nulls are grouped like any other value, because a missing value can also identify a person.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.functions.literals import explode_grid
from veilframe.operators.joins import salted_join
from veilframe.runtime import checkpoint
from veilframe.validation import require_columns

Views = Mapping[str, Sequence[str]]
"""Named sets of quasi-identifier columns, each defining one grouping of a table into equivalence classes."""


def make_views(*column_sets: Sequence[str]) -> Views:
    """Build one view per column set, named by joining its column names, as in ``zip+age``."""
    return {"+".join(columns): columns for columns in column_sets}


def class_sizes(
    df: DataFrame, qi_cols: Sequence[str], *, drop_nulls: bool = False
) -> DataFrame:
    """Return one row per class with its size ``n``. ``drop_nulls`` excludes rows with a missing quasi-identifier."""
    require_columns(df, qi_cols)
    filtered_df = df.dropna(subset=list(qi_cols)) if drop_nulls else df
    return filtered_df.groupBy(*qi_cols).agg(F.count("*").alias("n"))


def rank_by_size(classes: DataFrame) -> DataFrame:
    """Add ``size_rank``: one more than the number of strictly larger classes.

    Only the distinct sizes are ranked and broadcast. They add up to at most the table's N rows, so there are fewer
    than sqrt(2N) of them: 1.4 million for a trillion rows.
    """
    larger_sizes_window = Window.orderBy(F.desc("n")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        classes.groupBy("n")
        .count()
        .select(
            "n",
            (F.coalesce(F.sum("count").over(larger_sizes_window), F.lit(0)) + 1).alias(
                "size_rank"
            ),
        )
    )
    return classes.join(F.broadcast(ranks), "n").select(*classes.columns, "size_rank")


def class_profiles(
    df: DataFrame, qi_cols: Sequence[str], sensitive_col: str
) -> DataFrame:
    """Summarize the distribution of non-null ``sensitive_col`` values, with one row per class.

    Columns: ``n`` (all rows), ``n_values`` (non-null rows), ``distinct_values``, ``top_count`` (rows with the most
    frequent value), ``entropy`` (bits) and ``only_value`` (the value, if there is exactly one). Both aggregations
    combine on the map side, so large classes do not cause skew.
    """
    value_counts = class_sizes(df, list(dict.fromkeys([*qi_cols, sensitive_col])))
    value_counts = value_counts.withColumn(
        "_known", F.when(F.col(sensitive_col).isNotNull(), F.col("n"))
    )
    return value_counts.groupBy(*qi_cols).agg(
        F.expr("sum(n) AS n"),
        F.expr("coalesce(sum(_known), 0) AS n_values"),
        F.expr("count(_known) AS distinct_values"),
        F.expr("max(_known) AS top_count"),
        F.expr(
            "if(count(_known) = 1, 0, log2(sum(_known)) - sum(_known * log2(_known)) / sum(_known)) AS entropy"
        ),
        F.when(F.count("_known") == 1, F.max(sensitive_col)).alias("only_value"),
    )


def sensitive_distribution(
    df: DataFrame, qi_cols: Sequence[str], sensitive_col: str
) -> DataFrame:
    """Return the count ``n`` and the ``share`` of each non-null sensitive value within its class."""
    value_counts = checkpoint(
        class_sizes(df, [*qi_cols, sensitive_col]).filter(
            F.col(sensitive_col).isNotNull()
        )
    )
    totals = value_counts.groupBy(*qi_cols).agg(
        F.sum("n").alias("_class_rows"), F.count("*").alias("_cells")
    )
    joined_df = salted_join(
        value_counts, totals, qi_cols, size="_cells", spread_by=[sensitive_col]
    )
    return joined_df.select(
        *qi_cols, sensitive_col, "n", F.expr("n / _class_rows AS share")
    )


def view_keys(views: Views) -> list[str]:
    """Return the grouping keys that identify a class in the output of :func:`stack_views`."""
    return [
        "view",
        *dict.fromkeys(column for columns in views.values() for column in columns),
    ]


def stack_views(
    df: DataFrame,
    views: Views,
    sensitive_col: str | Mapping[str, str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one row per view, so that one scan and one shuffle compute the classes of all views.

    ``view`` is the view's index, and columns outside the view are null. ``sensitive_col``, which may be specified per
    view, is included as ``sensitive_value``, and the ``carry`` columns pass through unchanged.
    """
    qi_cols = view_keys(views)[1:]
    sensitive_by_view = (
        dict.fromkeys(views, sensitive_col)
        if isinstance(sensitive_col, str)
        else sensitive_col or {}
    )
    require_columns(df, [*qi_cols, *sensitive_by_view.values()])

    def when_in_views(names: Sequence[str], value: Column) -> Column:
        return F.when(
            F.col("view").isin([list(views).index(name) for name in names]), value
        )

    output_cols = [
        when_in_views([name for name in views if qi in views[name]], F.col(qi)).alias(
            qi
        )
        for qi in qi_cols
    ]
    if sensitive_by_view:
        values = [
            when_in_views([name], F.col(sensitive_by_view[name]).cast("string"))
            for name in views
        ]
        output_cols.append(F.coalesce(*values).alias("sensitive_value"))
    return df.withColumn("view", explode_grid(range(len(views)))).select(
        "view", *output_cols, *carry
    )


def pad_views(classes: DataFrame, view_count: int) -> DataFrame:
    """Add an all-null placeholder row per view, so that empty input still yields results. Aggregates skip the nulls."""
    placeholders = classes.sparkSession.range(view_count, numPartitions=1).selectExpr(
        "int(id) AS view"
    )
    return classes.unionByName(placeholders, allowMissingColumns=True)


def view_name(views: Views) -> Column:
    """Look up the view name for the index in the ``view`` column."""
    return F.array(*map(F.lit, views))[F.col("view")]


def summarize_views(
    classes: DataFrame, views: Views, *aggregates: str | Column
) -> DataFrame:
    """Aggregate the classes of stacked views into one row per ``view``, replacing the view index with its name."""
    columns = [
        F.expr(aggregate) if isinstance(aggregate, str) else aggregate
        for aggregate in aggregates
    ]
    return (
        pad_views(classes, len(views))
        .groupBy("view")
        .agg(*columns)
        .withColumn("view", view_name(views))
    )

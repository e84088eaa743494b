"""Exact ranks and medians within groups that are too large for one task.

A window over a whole group sorts it in a single task. To avoid this, the sort key is split into three levels, like
the digits in a radix sort: about 2^16 distinct keys per bucket, 2^24 buckets per range, and at most 2^24 ranges per
group. Each window covers only one level, which bounds its partition size for any data distribution without sampling
range boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.operators.joins import join_null_safe


def _exclusive_prefix_sum(
    weight: Column, group_cols: Sequence[str], key: str
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - weight


def _with_position(
    df: DataFrame, groups: Sequence[str], key: str, bucket: Column, weight: Column
) -> DataFrame:
    """Add ``position``, the total ``weight`` of smaller keys in the group, and ``group_rows``, the group total.

    ``bucket`` must be non-decreasing in ``key``.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    bucket_totals = (
        bucketed_df.groupBy(*groups, "_bucket")
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_range", F.shiftright("_bucket", 24))
    )
    range_offsets = (
        bucket_totals.groupBy(*groups, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *groups,
            "_range",
            _exclusive_prefix_sum(F.col("_weight"), groups, "_range").alias("_offset"),
            F.sum("_weight").over(Window.partitionBy(*groups)).alias("group_rows"),
        )
    )
    bucket_offsets = join_null_safe(
        bucket_totals, range_offsets, [*groups, "_range"]
    ).select(
        *groups,
        "_bucket",
        (
            F.col("_offset")
            + _exclusive_prefix_sum(F.col("_weight"), [*groups, "_range"], "_bucket")
        ).alias("_offset"),
        "group_rows",
    )
    return (
        join_null_safe(bucketed_df, bucket_offsets, [*groups, "_bucket"])
        .withColumn(
            "position",
            F.col("_offset") + _exclusive_prefix_sum(weight, [*groups, "_bucket"], key),
        )
        .drop("_bucket", "_offset")
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], key: str, bucket_bits: int = 16
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the group size ``group_rows``.

    Rows are ordered by ``key``, which must be a unique integer. Keys that differ only in their lowest
    ``bucket_bits`` share a bucket; a larger value performs better for sparse keys.
    """
    return _with_position(
        df,
        group_cols,
        key,
        F.shiftright(F.col(key).cast("long"), bucket_bits),
        F.lit(1),
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per group, averaging the two middle values for an even count.

    Values must be finite doubles. Avoids Spark's built-in ``median``, which holds all distinct values of a group in
    one task's memory.
    """
    value = F.col(value_col)
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    # The shifted logarithm orders doubles as their bit patterns do; keeping 36 of the 52 mantissa bits leaves
    # about 2^16 distinct values per bucket.
    bucket = F.coalesce(
        (F.signum(value) * (F.log2(F.abs(value)) + 1075) * 2.0**36).cast("bigint"),
        F.lit(0),
    )
    ranked_df = _with_position(
        value_counts, group_cols, value_col, bucket, F.col("_copies")
    )
    middle_df = ranked_df.filter(
        "position <= group_rows div 2 AND position + _copies > (group_rows - 1) div 2"
    )
    return middle_df.groupBy(*group_cols).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )

"""Null-safe joins and salting for skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.functions.literals import quoted
from veilframe.runtime import checkpoint

ROWS_PER_SALT = 20_000
MAX_SALTS = 65_536
MAX_HOT_KEYS = 10_000
KEY_BUCKETS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def exclude_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``excluded_df``.

    Uses a left outer join, which Catalyst leaves in place. An anti join would be pushed below a deduplication,
    shuffling all duplicates of a row to a single task.
    """
    flagged_df = excluded_df.select(*keys, F.lit(True).alias("_unwanted"))
    return (
        join_null_safe(df, flagged_df, keys, "left")
        .filter("_unwanted IS NULL")
        .drop("_unwanted")
    )


def salted_join(
    df: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    *,
    size: str = "n",
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``group_stats``, which has one row per key, salting hot keys to spread them across tasks.

    ``group_stats[size]`` is the group's row count. Each group gets one salt per ``ROWS_PER_SALT`` rows, and its
    ``group_stats`` row is replicated for each salt. Rows of ``df`` are salted by a hash of ``spread_by`` (all columns
    by default), so task retries are deterministic. Adaptive query execution cannot handle this skew, because it does
    not split a join whose input is an aggregate.

    Only the ``MAX_HOT_KEYS`` largest groups are broadcast. Any other group holds under 0.01% of the rows and joins on
    salt 0, which exists for every key, so the limit never affects the result. ``group_stats`` is read twice, so
    checkpoint it if it is expensive to compute.
    """
    num_salts_sql = (
        f"least(greatest(ceil({quoted(size)} / {ROWS_PER_SALT}), 1), {MAX_SALTS})"
    )
    hot_keys = (
        group_stats.filter(f"{quoted(size)} > {ROWS_PER_SALT}")
        .orderBy(F.desc(size), *keys)
        .limit(MAX_HOT_KEYS)
    )
    salt_sql = f"coalesce(pmod(xxhash64({', '.join(map(quoted, spread_by or df.columns))}), _salts), 0)"
    salted_df = (
        join_null_safe(
            df,
            F.broadcast(hot_keys.select(*keys, F.expr(f"{num_salts_sql} AS _salts"))),
            keys,
            "left",
        )
        .withColumn("_salt", F.expr(salt_sql))
        .drop("_salts")
    )
    salted_stats = group_stats.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts_sql} - 1))")
    )
    return join_null_safe(salted_df, salted_stats, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    *,
    size: str = "n",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add the per-group aggregates ``aggs`` to every row. ``size`` names the aggregate that holds the row count.

    A window needs only one shuffle, but processes each group in a single task. To detect skew, rows are first counted
    in ``KEY_BUCKETS`` hash buckets of their keys, which shuffles only counts. Groups in buckets that exceed the mean
    by more than ``ROWS_PER_SALT`` use :func:`salted_join` instead. This limits any group in the window to
    ``ROWS_PER_SALT`` rows plus 0.01% of the total.
    """
    bucket = F.pmod(F.xxhash64(*map(quoted, keys)), KEY_BUCKETS)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_counts.values()) / KEY_BUCKETS + ROWS_PER_SALT
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    is_skewed = bucket.isin(skewed_buckets)

    window = Window.partitionBy(*map(quoted, keys))
    windowed_df = df.filter(~is_skewed).withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    skewed_df = df.filter(is_skewed)
    if (
        skewed_buckets
    ):  # Skewed rows are read twice. If there are none, Spark prunes the join from the plan.
        skewed_df = checkpoint(skewed_df)
    stats = checkpoint(
        skewed_df.groupBy(*map(quoted, keys)).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
    )
    return windowed_df.unionByName(
        salted_join(skewed_df, stats, keys, size=size, spread_by=spread_by)
    )

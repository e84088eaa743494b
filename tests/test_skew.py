"""Test that joins, positions and medians stay exact on skewed data and that hot keys are spread across partitions."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_executed_plan
from veilframe import runtime
from veilframe.operators import exposure, joins
from veilframe.operators.classes import class_sizes, make_views
from veilframe.operators.ranking import exact_median, with_position
from veilframe.runtime import create_local_table


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def skewed(spark):
    """Return a DataFrame where a third of the rows have a null key, a sixth have key -1, and other groups are small."""
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 6 = 1 THEN -1 WHEN id % 3 != 0 THEN id % 1999 END AS key"
    )


@pytest.mark.parametrize("hot_keys", [1, joins.MAX_HOT_KEYS])
def test_salted_join_returns_each_row_exactly_once(
    spark, shuffled_joins, monkeypatch, hot_keys
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", hot_keys)
    df = skewed(spark)
    rows = df.collect()
    group_sizes = Counter(row.key for row in rows)
    assert_rows(
        joins.salted_join(df, class_sizes(df, ["key"]), ["key"]),
        [(*row, group_sizes[row.key]) for row in rows],
    )


def test_salted_join_balances_partitions(spark, shuffled_joins, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    df = skewed(spark)
    joined = joins.salted_join(df, class_sizes(df, ["key"]), ["key"])
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined.select(F.spark_partition_id()).collect()
    )
    assert "SortMergeJoin" in get_executed_plan(joined)
    assert max(partition_sizes.values()) < 1.4 * 30_000 / 8


@pytest.mark.parametrize("buckets", [7, joins.KEY_BUCKETS])
def test_group_totals_are_exact_and_large_groups_are_split(
    spark, shuffled_joins, monkeypatch, buckets
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(joins, "KEY_BUCKETS", buckets)
    df, ids_by_key = skewed(spark), defaultdict(list)
    for row_id, key in df.collect():
        ids_by_key[key].append(row_id)
    result = joins.with_group_totals(
        df, ["key"], {"n": F.count("*"), "total": F.sum("id")}
    )
    totals = {key: (len(ids), sum(ids)) for key, ids in ids_by_key.items()}
    assert_rows(
        result,
        [
            (row_id, key, *totals[key])
            for key, ids in ids_by_key.items()
            for row_id in ids
        ],
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in result.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1.4 * 30_000 / 8


def test_differencing_uses_one_shuffle_and_no_joins_for_small_groups(
    spark, shuffled_joins
):
    people = spark.range(1000).selectExpr("id", "id % 90 AS age", "id % 300 AS zip")
    plan = get_executed_plan(
        exposure.differencing_by_sum(people, "id", "age", make_views(["zip"]))
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


@pytest.mark.parametrize("rows_per_salt", [1, joins.ROWS_PER_SALT])
def test_differencing_handles_nulls_duplicates_and_empty_strings(
    spark, monkeypatch, rows_per_salt
):
    def run_differencing(rows):
        people = create_local_table(spark, rows, "id bigint, name string, age bigint")
        return exposure.differencing_by_sum(
            people, "id", "age", make_views(["name"])
        ).drop("view")

    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (2, "a", None),
        (3, "A", -5),
        (4, None, 100),
        (5, "", 1),
        (None, "a ", 4),
    ]
    expected = [(1, 2, 120, 100, 20, False)] * 2
    expected += [
        (3, 1, 120, 125, -5, True),
        (5, 1, 120, 119, 1, True),
        (None, 1, 120, 116, 4, True),
    ]
    assert_rows(run_differencing(rows), expected)
    assert_rows(run_differencing([]), [])


def test_deduplication_runs_before_exclude_keys_join(spark, shuffled_joins):
    df = skewed(spark).select("key").distinct()
    filtered = joins.exclude_keys(
        df, create_local_table(spark, [(None,), (-1,), (-1,)], "key bigint"), ["key"]
    )
    plan = get_executed_plan(filtered)
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")
    assert_rows(filtered, [(key,) for key in range(1999)])


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    df = skewed(spark)
    lookup = spark.range(100).toDF("key")
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(runtime.broadcast_if_small(lookup), "key")
    )
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_executed_plan(
        df.join(runtime.broadcast_if_small(lookup), "key")
    )


def test_with_position_handles_dense_sparse_and_extreme_ids(spark):
    rng = random.Random(1)
    groups = {
        "dense": list(range(65_000, 67_000)),
        "sparse": [rng.randrange(-(2**63), 2**63) for _ in range(500)],
        "mixed": [
            -(2**63),
            -1,
            0,
            2**16,
            2**40 - 1,
            2**40,
            2**63 - 1,
            *rng.sample(range(2**41, 2**42), 300),
        ],
        None: [3, 1],
    }
    rows = [(group, key) for group, keys in groups.items() for key in keys]
    rng.shuffle(rows)
    expected = [
        (group, key, len(keys), i)
        for group, keys in groups.items()
        for i, key in enumerate(sorted(keys))
    ]
    assert_rows(
        with_position(
            create_local_table(spark, rows, "g string, id bigint"), ["g"], "id"
        ),
        expected,
    )


def test_exact_median_handles_floating_point_edge_cases(spark):
    rng, groups = random.Random(2), defaultdict(list)
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1e300,
        -1e300,
        1.0,
        1 + 2**-52,
        1 - 2**-53,
        -1.0,
    ]
    for group in range(120):
        pool = [edge_cases, [rng.gauss(0, 10) for _ in range(50)], [7.5, 7.5, 9.0]][
            group % 3
        ]
        groups[group] = rng.choices(pool, k=1 + group // 3)
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians = exact_median(
        create_local_table(spark, rows, "g int, v double"), ["g"], "v"
    )
    assert_rows(
        medians,
        [(group, statistics.median(values)) for group, values in groups.items()],
        tolerance=1e-300,
    )

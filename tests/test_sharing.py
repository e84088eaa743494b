"""Test that any quorum reconstructs the secret, shares look random, and each custodian needs only its own shares."""

import itertools
import math
import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_by_key, read_rows, collect_rows
from veilframe.functions import field
from veilframe.operators import sharing
from veilframe.operators.sharing import Scheme
from veilframe.plans import shares
from veilframe.runtime import create_local_table
from veilframe.sources import store

PRIME = 8191
SEED = "made up for the tests"


def interpolate_at_zero(points, prime=PRIME):
    terms = (
        y * math.prod(b * pow(b - a, -1, prime) for b in points if b != a)
        for a, y in points.items()
    )
    return sum(terms) % prime


def reconstruct_per_quorum(values, degree):
    """Return the distinct secrets reconstructed by all minimal quorums, given the shares at x = 1, 2, ..."""
    return {
        interpolate_at_zero(dict(quorum))
        for quorum in itertools.combinations(enumerate(values, 1), degree + 1)
    }


def collect_sorted(df, key):
    shares_by_record = defaultdict(list)
    for (record_id, _), row in sorted(collect_by_key(df, key, "x").items()):
        shares_by_record[record_id].append(row.y)
    return shares_by_record


def make_shares(spark, pairs, scheme):
    df = create_local_table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id int, a bigint, b bigint",
    )
    return sharing.deal(df, ["id"], ["a", "b"], scheme, "test", SEED)


def test_lagrange_weights_match_known_values():
    scheme = Scheme.among(5, 2, PRIME)
    assert scheme.weights([1, 2]) == {1: 2, 2: 8190}
    assert scheme.weights([1, 2, 3]) == {1: 3, 2: 8188, 3: 1}


@given(
    st.lists(st.integers(0, PRIME - 1), min_size=2, max_size=4),
    st.sets(st.integers(1, PRIME - 1), min_size=4),
)
def test_weights_recover_the_constant_term(coefficients, points):
    weights = Scheme(len(coefficients) - 1, list(points), PRIME).weights(list(points))
    total = sum(
        weight * c * x**power
        for x, weight in weights.items()
        for power, c in enumerate(coefficients)
    )
    assert total % PRIME == coefficients[0]


@pytest.mark.parametrize(
    "arguments",
    [
        (0, [1, 2]),
        (2, [1, 2]),
        (1, [0, 1]),
        (1, [1, 1]),
        (1, [1, 7], 7),
        (1, [1, 2], 8192),
        (1, [1, 2], 2**61 - 1),
    ],
)
def test_rejects_invalid_schemes(arguments):
    with pytest.raises(ValueError):
        Scheme(*arguments)


def test_reconstruction_and_multiplication_reject_too_few_custodians(
    spark, tiny, output
):
    with pytest.raises(ValueError):
        sharing.reconstruct_from_quorum("y", Scheme.among(5, 2), [1, 2])
    with pytest.raises(ValueError):
        shares.shared_product_roundtrip(spark, tiny, output=output, degree=3)
    assert not os.path.exists(output)


@pytest.mark.parametrize(
    "scheme",
    [
        Scheme.among(5, 2, PRIME),
        Scheme.among(10, 4),
        Scheme(1, [1557, 6987, 6795, 6474], PRIME),
    ],
)
def test_share_arithmetic_matches_modular_arithmetic(spark, scheme):
    prime = scheme.prime
    pairs = [
        (5, 5),
        (6, 1),
        (59, 42),
        (0, 7),
        (prime - 1, prime - 1),
        (-3, 2),
        (2**63 - 1, -(2**63)),
    ]
    exprs = {
        "plus": field.add("a", 5, prime),
        "times": field.multiply("a", -2, prime),
        "sum": field.add("a", "b", prime),
        "product": field.multiply("a", "b", prime),
    }
    local_results = make_shares(spark, pairs, scheme).withColumns(exprs)
    quorum = scheme.points[-scheme.degree - 1 :]
    linear_results = local_results.groupBy("id").agg(
        *[
            sharing.reconstruct_from_quorum(name, scheme, quorum)
            for name in ("plus", "times", "sum")
        ]
    )
    assert_rows(
        linear_results,
        [
            (i, (a + 5) % prime, -2 * a % prime, (a + b) % prime)
            for i, (a, b) in enumerate(pairs)
        ],
    )
    products = sharing.reduce_degree(
        local_results, ["id"], "product", scheme, "test", SEED
    )
    reconstructed = sharing.reconstruct(products, ["id"], "product", scheme).select(
        "id", "status", "secret"
    )
    assert_rows(
        reconstructed, [(i, "ok", a * b % prime) for i, (a, b) in enumerate(pairs)]
    )


def test_degree_one_scheme_reconstructs_from_any_two_shares(spark):
    points = {1557: 5908, 6987: 5243, 6795: 7846, 6474: 3111}
    rows = [
        (i, x, points[x])
        for i, pair in enumerate(itertools.combinations(points, 2))
        for x in pair
    ]
    reconstructed = sharing.reconstruct(
        create_local_table(spark, rows, "id int, x int, y int"),
        ["id"],
        "y",
        Scheme(1, list(points), PRIME),
    )
    assert collect_rows(reconstructed.select("secret")) == [(12,)] * 6


def test_reconstruction_from_every_subset_with_and_without_a_corrupted_share(spark):
    subsets = [
        subset
        for size in range(6)
        for subset in itertools.combinations(range(1, 6), size)
    ]
    rows, expected = [], []
    for case, (subset, corrupted_x) in enumerate(
        (s, x) for s in subsets for x in (None, *s)
    ):
        for x in range(1, 6):
            invalid_y = [None, -1, PRIME][x % 3]
            rows += [
                (
                    case,
                    x,
                    (
                        (42 + 8000 * x + 77 * x * x + (x == corrupted_x)) % PRIME
                        if x in subset
                        else invalid_y
                    ),
                )
            ] * 2
        points = {x: y for _, x, y in rows[-10:] if x in subset}
        status = (
            "too_few"
            if len(subset) < 3
            else "inconsistent" if corrupted_x and len(subset) > 3 else "ok"
        )
        expected.append(
            (
                case,
                len(subset),
                status,
                interpolate_at_zero(points) if status == "ok" else None,
            )
        )
    df = create_local_table(spark, rows, "id int, x bigint, y bigint")
    assert_rows(
        sharing.reconstruct(df, ["id"], "y", Scheme.among(5, 2, PRIME)).drop("shares"),
        expected,
    )


def test_reconstruct_from_quorum_returns_null_when_a_share_is_missing(spark):
    scheme = Scheme.among(5, 2)
    assert (
        make_shares(spark, [(1, 1)], scheme)
        .filter("x != 2")
        .agg(sharing.reconstruct_from_quorum("a", scheme))
        .first()[0]
        is None
    )


def test_sums_of_large_field_elements_are_exact(spark):
    prime = field.MAX_PRIME
    total = spark.range(prime - 100_000, prime).agg(field.total("id", prime)).first()[0]
    assert total == sum(range(prime - 100_000, prime)) % prime


def test_custodians_can_multiply_independently_with_separate_seeds(spark):
    scheme = Scheme.among(3, 1)
    products = make_shares(spark, [(59, 42), (7, 6)], scheme).withColumn(
        "y", field.multiply("a", "b", scheme.prime)
    )
    sent = [
        sharing.send_reshares(
            products.filter(F.col("x") == x), ["id"], "y", scheme, "test", str(x)
        )
        for x in (1, 2, 3)
    ]
    messages = sent[0].union(sent[1]).union(sent[2])
    received = {
        x: collect_by_key(
            sharing.receive_reshares(
                messages.filter(F.col("x") == x), ["id"], "y", scheme
            ),
            "id",
        )
        for x in (1, 3)
    }
    assert [
        interpolate_at_zero(
            {x: rows[i].y for x, rows in received.items()}, scheme.prime
        )
        for i in (0, 1)
    ] == [2478, 42]


@pytest.mark.parametrize("job", [shares.share_add, shares.share_constants])
def test_custodian_needs_only_its_own_shares(spark, tiny, make_tables, job):
    custodian_tables = make_tables(
        secret_shares=[row for row in read_rows(tiny, "secret_shares") if row["x"] == 4]
    )
    assert_rows(
        job(spark, custodian_tables), job(spark, tiny).filter("x = 4").collect()
    )


def test_column_shares_reconstruct_from_any_three_partitions_and_look_random(
    spark, small, output
):
    secrets = {
        row["rec_num"]: row["atothrs"]
        for row in read_rows(small, "labour_survey")
        if row["atothrs"] is not None
    }
    shares_by_record = collect_sorted(
        shares.share_column(spark, small, output=output, seed=SEED), "rec_num"
    )
    assert {
        key: reconstruct_per_quorum(values, 2)
        for key, values in shares_by_record.items()
    } == {k: {s % PRIME} for k, s in secrets.items()}
    for custodian in range(5):
        bucket_counts = Counter(
            values[custodian] // 1024 for values in shares_by_record.values()
        )
        assert all(
            count == pytest.approx(len(shares_by_record) / 8, rel=0.15)
            for count in bucket_counts.values()
        )
    second_difference_counts = Counter(
        (y[0] - 2 * y[1] + y[2]) % PRIME for y in shares_by_record.values()
    )
    assert max(second_difference_counts.values()) < 12

    folder = store.published_path(spark, f"{output}/shares")
    assert sorted(name for name in os.listdir(folder) if "=" in name) == [
        f"x={x}" for x in range(1, 6)
    ]
    assert spark.read.parquet(f"{folder}/x=3").columns == ["rec_num", "y"]


def test_sum_round_trip(spark, tiny):
    people = {
        r["rec_num"]: r
        for r in read_rows(tiny, "labour_survey")
        if None not in (r["paidot"], r["unpaidot"])
    }
    results = collect_by_key(
        shares.shared_sum_roundtrip(spark, tiny, seed=SEED), "rec_num"
    )
    assert set(results) == set(people)
    for key, row in results.items():
        assert row.shifted == (people[key]["paidot"] + 2) % PRIME
        assert (
            reconstruct_per_quorum(row.shares, 1)
            == {row.total}
            == {(row.shifted + people[key]["unpaidot"]) % PRIME}
        )
    assert (
        max(
            Counter(
                (row.shares[3] - row.shares[2]) % PRIME for row in results.values()
            ).values()
        )
        < 6
    )


def test_product_round_trip(spark, tiny, make_tables):
    rows = read_rows(tiny, "labour_survey") + [
        {"rec_num": -1, "atothrs": -11, "hrlyearn": 2**62 + 1}
    ]
    expected_pay = {
        row["rec_num"]: (row["atothrs"] // 10) * (row["hrlyearn"] // 100) % PRIME
        for row in rows
        if None not in (row["atothrs"], row["hrlyearn"])
    }
    results = collect_by_key(
        shares.shared_product_roundtrip(
            spark, make_tables(labour_survey=rows), seed=SEED
        ),
        "rec_num",
    )
    assert {key: row.product for key, row in results.items()} == expected_pay
    assert all(
        reconstruct_per_quorum(row.shares, 2) == {row.product}
        for row in results.values()
    )
    assert sum(row.product in row.shares for row in results.values()) < 5


def test_multiplying_stored_shares_produces_fresh_shares_of_the_same_degree(
    spark, small, output
):
    shares_by_record = defaultdict(dict)
    for row in read_rows(small, "secret_shares"):
        is_valid = row["y"] is not None and 0 <= row["y"] < PRIME
        shares_by_record[row["record_id"]].update(
            {(row["operand"], row["x"]): row["y"]} if is_valid else {}
        )
    expected = {
        record_id: interpolate_at_zero(
            {x: record_shares["a", x] * record_shares["b", x] for x in range(1, 6)}
        )
        for record_id, record_shares in shares_by_record.items()
        if len(record_shares) == 10
    }
    result = shares.share_multiply(spark, small, output=output, seed=SEED)
    assert_rows(result.select("record_id", "product"), list(expected.items()) * 5)
    assert all(
        reconstruct_per_quorum(values, 2) == {expected[record_id]}
        for record_id, values in collect_sorted(result, "record_id").items()
    )
    assert result.filter("y = product").count() < 8
    incomplete_records = collect_by_key(
        store.read_published(spark, f"{output}/incomplete_records"), "record_id"
    )
    assert set(incomplete_records) == set(shares_by_record) - set(expected)

"""Test generalization, k-anonymity, l-diversity and suppression on tables small enough to verify manually."""

import itertools
import math
import os

import pytest

from tests.support import assert_rows, collect_by_key, read_rows, collect_rows
from veilframe.functions.coarsen import floor_divide, truncate_to_band, zero_digits
from veilframe.operators import anonymity, classes, exposure, profile, suppression
from veilframe.operators.generalize import drop_identifiers, generalize
from veilframe.operators.suppression import Guarantee, GuaranteeError
from veilframe.plans import census
from veilframe.runtime import create_local_table
from veilframe.sources import store

WARD_QUASI_IDENTIFIERS = {"ward": ["ward"]}


def patients(spark, **wards):
    """Build a DataFrame with one row per character of each ward's string, using the character as the sensitive value."""
    rows = [
        (ward, illness) for ward, illnesses in wards.items() for illness in illnesses
    ]
    return create_local_table(spark, rows, "ward string, illness string")


def people(*groups):
    """Build census rows from (row count, column values) pairs."""
    rows = [values for count, values in groups for _ in range(count)]
    return [{"row_id": row_id, **values} for row_id, values in enumerate(rows)]


def test_zero_digits_truncates_toward_zero(spark):
    df = create_local_table(
        spark, [(47401,), (-20417,), (7,), (None,), (-(2**63),)], "v bigint"
    )
    assert collect_rows(
        df.select(*[zero_digits("v", digits) for digits in (0, 2, 4, 10, 19)])
    ) == [
        (47401, 47400, 40000, 0, 0),
        (-20417, -20400, -20000, 0, 0),
        (7, 0, 0, 0, 0),
        (None,) * 5,
        (-(2**63), -9223372036854775800, -9223372036854770000, -9223372030000000000, 0),
    ]


def test_truncate_to_band_and_floor_divide_handle_extreme_values(spark):
    balances = [1999.9, -999.5, -0.5, math.nan, math.inf, 1e19, None]
    banded_df = create_local_table(
        spark, [(balance,) for balance in balances], "v double"
    ).select(truncate_to_band("v", 3))
    assert [band for (band,) in collect_rows(banded_df)] == [
        1000,
        -1000,
        0,
        None,
        None,
        None,
        None,
    ]
    amounts = [199, -1, -100, -101, 2**63 - 1, -(2**63)]
    quotients_df = create_local_table(
        spark, [(amount,) for amount in amounts], "v bigint"
    ).select(floor_divide("v", 100))
    assert collect_rows(quotients_df) == [(amount // 100,) for amount in amounts]


def test_generalization_is_idempotent(spark, tiny):
    generalized_df = census.generalize_table(spark, tiny)
    assert_rows(
        generalize(generalized_df, digits={"zip": 2, "age": 1}, mask=["sex"]),
        generalized_df.collect(),
    )


def test_rejects_invalid_arguments(spark):
    df = patients(spark, a="xy")
    for invalid_call in (
        lambda: drop_identifiers(df, ["nmae"]),
        lambda: generalize(df, digits={"ward": 1}),
        lambda: zero_digits("ward", -1),
        lambda: anonymity.audit(df, {"view": ["missing"]}, "illness"),
        lambda: anonymity.audit(df, WARD_QUASI_IDENTIFIERS, "missing"),
        lambda: anonymity.k_anonymity(df, WARD_QUASI_IDENTIFIERS, [0]),
        lambda: anonymity.l_diversity(df, WARD_QUASI_IDENTIFIERS, "illness", 0),
        lambda: anonymity.l_diversity(
            df, WARD_QUASI_IDENTIFIERS, "illness", 2, ["recursive"]
        ),
        lambda: Guarantee(["ward"], k=0),
    ):
        with pytest.raises(ValueError):
            invalid_call()


@pytest.mark.parametrize(
    ("wards", "largest_k"),
    [
        ({"a": "xx", "b": "x"}, 1),
        ({"a": "xx", "b": "xx"}, 2),
        ({"a": "x"}, 1),
        ({}, math.inf),
    ],
)
def test_k_anonymity_holds_up_to_smallest_class_size(spark, wards, largest_k):
    result_df = anonymity.k_anonymity(
        patients(spark, **wards), WARD_QUASI_IDENTIFIERS, [1, 2, 3]
    )
    assert_rows(
        result_df.select("k", "is_anonymous"), [(k, k <= largest_k) for k in (1, 2, 3)]
    )


def test_suppression_cost_counts_classes_and_rows_separately(spark):
    sizes = [12, 12, 10, 8, 6, 6, 4, 4, 3, 3] + [2] * 10 + [1] * 12
    df = patients(spark, **{f"w{i}": "x" * size for i, size in enumerate(sizes)})
    cost = anonymity.k_anonymity(df, WARD_QUASI_IDENTIFIERS, [3]).first()
    assert (cost.total_rows, cost.classes, cost.classes_below_k, cost.rows_below_k) == (
        100,
        32,
        22,
        32,
    )


def test_nulls_form_equivalence_class_unless_dropped(spark):
    df = create_local_table(spark, [("a",), ("a",), (None,), ("",)], "ward string")
    assert_rows(classes.class_sizes(df, ["ward"]), [("a", 2), (None, 1), ("", 1)])
    assert_rows(classes.class_sizes(df, ["ward"], drop_nulls=True), [("a", 2), ("", 1)])


@pytest.mark.parametrize(
    ("kind", "diversity", "expected"),
    [
        ("probabilistic", 2, True),
        ("probabilistic", 2.1, False),
        ("entropy", 2.8, True),
        ("entropy", 3, False),
    ],
)
def test_l_diversity(spark, kind, diversity, expected):
    df = patients(spark, a="hvcc", b="chvv", c="hvcc")
    assert (
        anonymity.l_diversity(df, WARD_QUASI_IDENTIFIERS, "illness", diversity, [kind])
        .first()
        .is_diverse
        is expected
    )


@pytest.mark.parametrize("wards", [{"a": "xyz" * 7, "b": "xyz"}, {}])
def test_uniform_classes_and_empty_tables_are_l_diverse(spark, wards):
    result_df = anonymity.l_diversity(
        patients(spark, **wards), WARD_QUASI_IDENTIFIERS, "illness", 3
    )
    assert_rows(
        result_df.select("kind", "is_diverse"),
        [("entropy", True), ("probabilistic", True)],
    )


@pytest.mark.parametrize(
    ("wards", "expected"),
    [
        ({"a": "hvcc", "b": "chvv"}, (2, 2**1.5)),
        ({"a": "xy"}, (2, 2)),
        ({"a": "xxxxyz"}, (1.5, 6 / 4 ** (2 / 3))),
    ],
)
def test_max_l(spark, wards, expected):
    report_df = anonymity.audit(
        patients(spark, **wards), WARD_QUASI_IDENTIFIERS, "illness"
    )
    assert_rows(report_df.select("max_l_probabilistic", "max_l_entropy"), [expected])


def test_max_l_for_adult_census_counts(spark):
    # Low- and high-income counts in the public Adult census dataset, grouped by generalized education and marital status.
    counts = [(1792, 212), (2217, 32), (7797, 6609), (12914, 988)]
    df = patients(
        spark,
        **{f"w{i}": "l" * low + "h" * high for i, (low, high) in enumerate(counts)},
    )
    report_df = anonymity.audit(df, WARD_QUASI_IDENTIFIERS, "illness").select(
        "max_l_probabilistic", "max_l_entropy"
    )
    assert_rows(report_df, [(1.0144339197113217, 1.0774895025229903)], tolerance=1e-12)


@pytest.mark.parametrize(
    "job", [census.anonymity_audit_report, census.l_diverse_release]
)
@pytest.mark.parametrize("column", ["sex", "target"])
def test_rejects_census_missing_required_column(spark, tiny, tmp_path, job, column):
    spark.read.parquet(f"{tiny}/census_people.parquet").drop(column).write.parquet(
        f"{tmp_path}/census_people.parquet"
    )
    with pytest.raises(ValueError, match=column):
        job(spark, str(tmp_path))


def test_audits_return_results_for_empty_census(spark, make_tables):
    tables = make_tables(census_people=[])
    assert set(collect_rows(census.k_anonymity(spark, tables).drop("qi_set", "k"))) == {
        (None, True, 0)
    }
    assert (
        collect_rows(census.duplicate_rows(spark, tables).drop("column_set"))
        == [(0, 0, 0, 0)] * 3
    )
    assert (
        collect_rows(census.table_profile(spark, tables).drop("column_name"))
        == [(0, 0, 0, None, None, None)] * 13
    )
    assert (
        collect_rows(
            census.approx_uniqueness_scan(spark, tables).drop("qi_set", "n_columns")
        )
        == [(0, 0, None)] * 63
    )
    assert_rows(
        census.minimal_generalization(spark, tables),
        [(k, 0, 0, False, 0, 0) for k in (3, 7)],
    )
    assert_rows(
        census.logistic_gradient(spark, tables), [(dim, 0, None) for dim in range(5)]
    )


def test_rerun_replaces_release_and_reports_suppressed_rows(spark, make_tables, output):
    tables = make_tables(
        census_people=people(
            (7, {"zip": 47401, "age": 31}), (6, {"zip": 48001, "age": 31})
        )
    )
    assert census.k_anonymous_release(spark, tables, output=output, k=6).count() == 13
    census.k_anonymous_release(spark, tables, output=output)
    release_df = store.read_published(spark, f"{output}/release")
    assert (
        collect_rows(release_df.select("zip", "age", "sex")) == [(47000, 30, None)] * 7
    )
    assert not {"row_id", "name", "dob", "ssn"} & set(release_df.columns)
    report = store.read_published(spark, f"{output}/suppression_report").first()
    assert (report.classes_too_small, report.rows_too_small, report.rows_kept) == (
        1,
        6,
        7,
    )


def test_l_diverse_release_keeps_class_at_threshold_and_reports_both_suppression_reasons(
    spark, make_tables, output
):
    rows = people(
        *[
            (4, {"zip": 1000, "target": "low"}),
            (1, {"zip": 1000, "target": "high"}),
            (1, {"zip": 1000}),
        ],
        *[(5, {"zip": 2000, "target": "low"}), (1, {"zip": 2000, "target": "high"})],
        *[
            (3, {"zip": 3000}),
            (1, {"zip": 4000, "target": "low"}),
            (1, {"zip": 4000, "target": "high"}),
        ],
    )
    release_df = census.l_diverse_release(
        spark, make_tables(census_people=rows), output=output
    )
    assert collect_rows(release_df.select("zip")) == [(1000,)] * 6
    report = store.read_published(spark, f"{output}/suppression_report").first()
    assert (report.rows_too_small, report.rows_not_diverse) == (2, 9)


def test_table_that_fails_validation_is_not_published(spark, output):
    guarantee = Guarantee(["ward"], 2, "illness", 2)
    for wards in ({"a": "xy", "b": "x"}, {"a": "xy", "b": "xx"}):
        with pytest.raises(GuaranteeError):
            store.publish(
                patients(spark, **wards),
                output,
                check=lambda df: suppression.verify(df, guarantee),
            )
    assert store.published_path(spark, output) is None


def test_reidentification_report_writes_no_direct_identifiers(spark, tiny, output):
    census.reidentification_report(spark, tiny, output=output)
    assert sorted(os.listdir(output)) == ["deidentified", "reidentification_report"]
    assert not {"row_id", "name", "ssn"} & set(
        store.read_published(spark, f"{output}/deidentified").columns
    )


def test_linkage_against_different_release(spark):
    auxiliary_df = create_local_table(
        spark,
        [(1, "a"), (2, "b"), (3, "c"), (4, "z"), (5, None)],
        "id int, ward string",
    )
    release_df = patients(spark, a="x", b="yy", c="xy").union(
        create_local_table(spark, [(None, "x")], "w string, i string")
    )
    expected = [
        (1, 1, True, "x"),
        (2, 2, False, "y"),
        (3, 2, False, None),
        (4, 0, False, None),
        (5, 0, False, None),
    ]
    assert_rows(
        exposure.linkage(auxiliary_df, release_df, "id", ["ward"], "illness"), expected
    )


def test_uniqueness_estimates_are_close_to_exact_counts(spark, small):
    records = read_rows(small, "census_people")
    estimates = collect_by_key(census.approx_uniqueness_scan(spark, small), "qi_set")
    attributes = ["zip", "dob", "age", "sex", "education", "marital_status"]
    subsets = [
        subset
        for size in range(1, 7)
        for subset in itertools.combinations(attributes, size)
    ]
    assert len(estimates) == len(subsets) == 63
    for subset in subsets:
        row = estimates["+".join(subset)]
        exact = len({tuple(map(record.get, subset)) for record in records})
        assert (row.n_columns, row.total_rows) == (len(subset), len(records))
        assert row.approx_classes == pytest.approx(exact, rel=0.04)
        assert row.distinct_ratio == min(1, row.approx_classes / len(records))


def test_profile_handles_mixed_types_and_column_names_with_spaces(spark):
    df = create_local_table(
        spark,
        [(2**63 - 1, 0.5, "é"), (2**63 - 1, 2.5, "z")],
        "`big one` bigint, f double, t string",
    )
    expected = [
        ("big one", 2, 0, 1, str(2**63 - 1), str(2**63 - 1), 2.0**63),
        ("f", 2, 0, 2, "0.5", "2.5", 1.5),
        ("t", 2, 0, 2, "z", "é", None),
    ]
    assert_rows(profile.profile_columns(df, df.columns), expected)

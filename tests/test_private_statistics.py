"""Test that noise follows the stated distribution, depends only on seed and cell, and is calibrated to sensitivity."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_by_key, read_rows, collect_rows
from veilframe.functions import noise
from veilframe.operators import mechanisms, private_statistics
from veilframe.plans import labour
from veilframe.runtime import create_local_table
from veilframe.sources import store

SEED = "made up for the tests"


@pytest.fixture(scope="module")
def respondents(small):
    return read_rows(small, "labour_survey", once_by="rec_num")


def true_cdf(rows, num_thresholds=990, bin_width=1):
    hours = np.array(
        [row["atothrs"] // bin_width for row in rows if row["atothrs"] is not None]
    )
    return np.array([(hours < threshold).sum() for threshold in range(num_thresholds)])


def get_hourly_wages(rows):
    return np.array(
        [row["hrlyearn"] / 100 for row in rows if row["hrlyearn"] is not None]
    )


def filter_by_province(rows, province):
    return [row for row in rows if row["prov"] == province]


def test_noise_samples_follow_their_distributions_and_are_independent(spark):
    key = noise.key_sql(SEED, "one", "id")
    other_key = noise.key_sql(SEED, "two", "id")
    exprs = [
        noise.uniform_sql(key, 9),
        noise.laplace_sql(key, 1),
        *(noise.gaussian_sql(k, 2) for k in (key, other_key)),
    ]
    num_samples = 200_000
    samples = (
        spark.range(num_samples)
        .selectExpr(*exprs)
        .toDF(*"abcd")
        .toArrow()
        .to_pandas()
        .to_numpy()
        .T
    )
    normal_cdf = np.vectorize(lambda x: math.erfc(-x / math.sqrt(2)) / 2)
    cdfs = [
        lambda x: x,
        lambda x: 0.5 - 0.5 * np.sign(x) * np.expm1(-abs(x)),
        normal_cdf,
        normal_cdf,
    ]
    for values, cdf in zip(samples, cdfs):
        assert np.abs(
            cdf(np.sort(values)) - np.arange(num_samples) / num_samples
        ).max() < 2 / math.sqrt(num_samples)
    assert samples.var(axis=1) == pytest.approx([1 / 12, 2, 1, 1], rel=0.02)
    samples_with_lag = np.vstack([samples[:, 1:], samples[:, :-1]])
    assert np.abs(np.corrcoef(samples_with_lag) - np.eye(8)).max() < 0.01


def test_distinct_identifiers_produce_distinct_noise_keys(spark):
    pairs = [
        ("a:b", "c"),
        ("a", "b:c"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-1", "a"),
        (None, None),
        ("1:a", None),
    ]
    keys = create_local_table(spark, pairs, "a string, b string").selectExpr(
        noise.key_sql(SEED, "label", "a", "b")
    )
    assert len(set(collect_rows(keys))) == len(pairs)


def test_seed_is_random_unless_provided(monkeypatch):
    monkeypatch.delenv(noise.SEED_VARIABLE, raising=False)
    assert noise.resolve_seed(None) != noise.resolve_seed(None)
    monkeypatch.setenv(noise.SEED_VARIABLE, SEED)
    assert (noise.resolve_seed(None), noise.resolve_seed("other")) == (SEED, "other")


def test_mechanisms_are_calibrated():
    assert mechanisms.laplace(990, 2).scale == 495
    assert mechanisms.gaussian(math.sqrt(990), 1, 1e-5).scale == pytest.approx(
        math.sqrt(1980 * math.log(125_000))
    )
    renyi = mechanisms.renyi(112, 5, 0.001, 1e-5)
    assert (renyi.scale, renyi.epsilon) == pytest.approx((5600, 2.879231366242557))


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (labour.laplace_release, {"epsilon": 0}),
        (labour.laplace_release, {"epsilon": math.inf}),
        (labour.dp_count_above, {"epsilon_per_cap": math.nan}),
        (labour.dp_mean, {"epsilon": -1}),
        (labour.dp_cdf_laplace, {"epsilon": 0}),
        (labour.dp_cdf_gaussian, {"epsilon": 1.5}),
        (labour.dp_cdf_gaussian, {"delta": 1}),
        (labour.dp_cdf_renyi, {"order": 1}),
        (labour.survey_private_release, {"wage_epsilon": 0}),
        (labour.survey_private_release, {"hours_epsilon": -1}),
    ],
)
def test_rejects_invalid_privacy_parameters(spark, tiny, job, settings):
    with pytest.raises(ValueError):
        job(spark, tiny, **settings)


def test_zero_sensitivity_adds_no_noise_and_different_budgets_use_independent_noise(
    spark,
):
    cells = spark.range(2000).withColumn("n", F.lit(7.0))
    releases = [
        mechanisms.laplace(*params).perturb("n", ["id"], "same", SEED)
        for params in ((0, 1), (1, 1), (1, 2))
    ]
    exact, noisy_eps1, noisy_eps2 = np.array(collect_rows(cells.select(*releases))).T
    assert set(exact) == {7.0}
    assert abs(np.corrcoef(noisy_eps1, noisy_eps2)[0, 1]) < 0.1


def test_counts_cover_the_public_domains(spark, small, respondents):
    true_counts = Counter((row["prov"], row["noc_43"]) for row in respondents)
    release = collect_by_key(
        labour.laplace_release(spark, small, seed=SEED), "prov", "noc_43"
    )
    assert set(release) == {
        (province, code) for province in range(1, 11) for code in range(1, 44)
    }
    errors = np.abs(
        [row.noisy_count - true_counts[cell] for cell, row in release.items()]
    )
    assert 0.8 < errors.mean() < 1.2 and 0 < errors.min() and errors.max() < 20


def test_dp_count_above_counts_wages_strictly_above_each_cap(spark, small, respondents):
    expected = [
        (
            province,
            cap,
            float(
                (
                    get_hourly_wages(filter_by_province(respondents, province)) > cap
                ).sum()
            ),
        )
        for province in range(1, 11)
        for cap in (50, 100, 200, 250)
    ]
    nearly_exact = labour.dp_count_above(spark, small, epsilon_per_cap=1e15, seed=SEED)
    assert_rows(nearly_exact.drop("noise_scale"), expected)
    release = collect_by_key(
        labour.dp_count_above(spark, small, seed=SEED), "prov", "cap"
    )
    assert (
        0.1
        < np.mean([abs(release[row[:2]].noisy_count - row[2]) for row in expected])
        < 0.45
    )


def test_dp_mean_uses_clipped_wages(spark, small, respondents):
    errors = []
    for province, row in collect_by_key(
        labour.dp_mean(spark, small, seed=SEED), "prov"
    ).items():
        clipped = get_hourly_wages(filter_by_province(respondents, province)).clip(
            0, 230
        )
        errors += [
            abs(row.noisy_sum - clipped.sum()) / 115,
            abs(row.noisy_count - len(clipped)) / 0.5,
        ]
        assert row.mean_wage == row.noisy_sum / max(row.noisy_count, 1)
    assert len(errors) == 20 and 0.4 < np.mean(errors) < 2


def test_clipping_bounds_outlier_contribution_to_sum(spark):
    def compute_private_mean(values):
        df = create_local_table(spark, [(value,) for value in values], "wage double")
        return private_statistics.private_mean(
            df, "wage", (0, 230), {}, 1.0, seed=SEED
        ).first()

    before = compute_private_mean([20.0, 60.0])
    after = compute_private_mean([20.0, 60.0, 1e12, None, math.nan])
    assert (
        after.noisy_sum - before.noisy_sum,
        after.noisy_count - before.noisy_count,
    ) == pytest.approx((230, 1))
    assert compute_private_mean([]).noisy_sum != 0


def test_cumulative_counts_handle_boundary_values(spark):
    values = [-25, -1, 0, 9, 10, 29, 30, 39, 2**31 - 1, None]
    df = create_local_table(
        spark, [("a", value) for value in values] + [("unlisted", 0)], "g string, v int"
    )
    counts = private_statistics.cumulative_counts(
        df, "v", 4, {"g": ["a", "empty"]}, width=10
    )
    assert_rows(
        counts,
        [("a", t, n) for t, n in enumerate([2, 4, 5, 6])]
        + [("empty", t, 0) for t in range(4)],
    )


def test_totals_exclude_codes_between_domain_values(spark):
    df = create_local_table(spark, [(1.0,), (1.5,)], "code double")
    assert_rows(
        private_statistics.totals_over_domains(
            df, {"code": range(1, 3)}, {"n": F.lit(1)}
        ),
        [(1, 1), (2, 0)],
    )


@pytest.mark.parametrize(
    "job", [labour.dp_cdf_laplace, labour.dp_cdf_gaussian, labour.dp_cdf_renyi]
)
def test_cdf_noise_has_expected_standard_deviation(spark, small, respondents, job):
    expected_std = {
        labour.dp_cdf_laplace: 990 * math.sqrt(2),
        labour.dp_cdf_gaussian: math.sqrt(
            1980 * math.log(1.25 * len(respondents) ** 2 / 0.9)
        ),
        labour.dp_cdf_renyi: math.sqrt(990 * 5 / 0.002),
    }[job]
    true_cdfs = {
        province: true_cdf(filter_by_province(respondents, province))
        for province in range(1, 11)
    }
    release = collect_by_key(job(spark, small, seed=SEED), "prov", "threshold")
    errors = np.array(
        [
            row.noisy_count - true_cdfs[province][threshold]
            for (province, threshold), row in release.items()
        ]
    )
    assert len(errors) == 9900
    assert release[1, 0][2] == pytest.approx(
        990 if job is labour.dp_cdf_laplace else expected_std
    )
    assert abs(errors.mean()) < 0.04 * expected_std and errors.std() == pytest.approx(
        expected_std, rel=0.04
    )


def test_release_error_matches_each_mechanism(spark, small, respondents):
    report = collect_by_key(
        labour.release_error(spark, small, seed=SEED), "mechanism", "thresholds"
    )
    assert set(report) == {
        (name, size) for name in ("laplace", "gauss") for size in (990, 99)
    }
    for (name, size), row in report.items():
        scale = (
            size
            if name == "laplace"
            else math.sqrt(2 * size * math.log(1.25 * len(respondents) ** 2 / 0.9))
        )
        expected = size * scale * (1 if name == "laplace" else math.sqrt(2 / math.pi))
        assert row.true_total == true_cdf(respondents, size, 990 // size).sum()
        assert row.noise_scale == pytest.approx(scale)
        assert row.total_abs_error == pytest.approx(expected, rel=4 / math.sqrt(size))
        assert row.relative_error == row.total_abs_error / row.true_total


def test_survey_release_publishes_budget_and_is_reused_on_rerun(
    spark, small, respondents, output
):
    release = collect_by_key(
        labour.survey_private_release(spark, small, output=output, seed=SEED),
        "statistic",
        "cutoff",
    )
    assert len(release) == 4 + 1 + 3 * 990
    assert release["wage_mean", 0].noise_scale is None
    assert release["wage_mean", 0].value == pytest.approx(
        get_hourly_wages(respondents).clip(0, 230).mean(), abs=0.5
    )
    for cap in (50, 100, 200, 250):
        assert (
            0
            < abs(
                release["wage_above", cap].value
                - (get_hourly_wages(respondents) > cap).sum()
            )
            < 5
        )
    for statistic, std_factor in (
        ("cdf_laplace", math.sqrt(2)),
        ("cdf_gauss", 1),
        ("cdf_renyi", 1),
    ):
        errors = np.array(
            [release[statistic, cutoff].value for cutoff in range(990)]
        ) - true_cdf(respondents)
        assert errors.std() == pytest.approx(
            release[statistic, 0].noise_scale * std_factor, rel=0.12
        )

    assert sorted(os.listdir(output)) == ["budget", "release"]
    expected_budget = [
        ("wage_above", 16, 0),
        ("wage_mean", 4, 0),
        ("cdf_laplace", 1, 0),
        ("cdf_gauss", 1, 0.9 / len(respondents) ** 2),
        ("cdf_renyi", 2.879231366242557, 1e-5),
    ]
    assert_rows(store.read_published(spark, f"{output}/budget"), expected_budget)
    assert_rows(
        labour.survey_private_release(spark, small, output=output, seed="another"),
        release.values(),
        0,
    )


@pytest.mark.parametrize(
    "job",
    [
        labour.laplace_release,
        labour.dp_mean,
        labour.release_error,
        labour.survey_private_release,
        labour.ldp_encode,
    ],
)
def test_noise_depends_on_seed_not_row_order_or_duplicates(
    spark, tiny, make_tables, job
):
    rows = read_rows(tiny, "labour_survey")
    reordered = make_tables(labour_survey=rows[::-1] + rows[:100])
    expected = job(spark, tiny, seed=SEED).collect()
    assert_rows(job(spark, reordered, seed=SEED), expected, tolerance=0)
    with pytest.raises(AssertionError):
        assert_rows(job(spark, tiny, seed="another"), expected)

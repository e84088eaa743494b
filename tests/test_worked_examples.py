"""Small cases whose expected rows were worked out by hand. All people in them are made up for the tests."""

import math

import pytest

from tests.support import assert_rows
from veilframe.plans import census, images, labour, runs, shares, votes
from veilframe.plans.census.preparation import EXPORT_HEADER


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def people(make_tables):
    rows = records(
        "row_id name dob zip age sex education education_num marital_status hours_per_week target",
        (1, "Ann", "d1", 47401, 30, "F", "HS-grad", 9, "Divorced", 41, ">50K"),
        (2, "Ann", "d2", 47401, 30, "F", "HS-grad", 9, "DIVORCED", 40, ">50K"),
        (3, "Bo", "d1", 47999, 39, "F", "HS-grad", 9, "Widowed", 60, None),
        (4, None, "d3", 12000, 40, "M", "HS-grad", 9, None, 60, "<=50K"),
        (5, "Cy", None, 12000, 41, "M", "9th", 8, "Separated", 60, ">50K"),
        (
            6,
            "Di",
            "d4",
            None,
            None,
            None,
            "hs-grad",
            None,
            "Never-married",
            None,
            "<=50K",
        ),
    )
    return make_tables(census_people=rows)


def test_record_filter_selects_cohort(spark, people):
    assert_rows(census.record_filter(spark, people).select("row_id"), [(1,), (3,)])


def test_head_sample_returns_first_100_rows_by_id(spark, make_tables):
    tables = make_tables(census_people=[{"row_id": 7 * n} for n in range(140, -10, -1)])
    assert_rows(
        census.head_sample(spark, tables),
        [(7 * n, None, None, None) for n in range(-9, 91)],
    )


def test_category_generalization_and_income_distribution(spark, people):
    expected = [
        (1, ">=HS", "Not Married"),
        (5, "<HS", "Not Married"),
        (6, "hs-grad", "Not Married"),
    ]
    expected += [(2, ">=HS", "Married"), (3, ">=HS", "Married"), (4, ">=HS", "Married")]
    assert_rows(census.generalize_categories(spark, people).drop("target"), expected)
    expected = [
        (">=HS", "Married", ">50K", 1, 0.5),
        (">=HS", "Married", "<=50K", 1, 0.5),
        (">=HS", "Not Married", ">50K", 1, 1),
        ("<HS", "Not Married", ">50K", 1, 1),
        ("hs-grad", "Not Married", "<=50K", 1, 1),
    ]
    assert_rows(census.sensitive_distribution(spark, people), expected)


def test_equivalence_class_ranks_and_homogeneity_audit(spark, people):
    unique = [(47999, "F", 39), (12000, "M", 40), (12000, "M", 41), (None, None, None)]
    assert_rows(
        census.equivalence_classes(spark, people),
        [(47401, "F", 30, 2, 1), *((*qis, 1, 2) for qis in unique)],
    )
    expected = [
        (47000, "F", 30, 3, 1, True, ">50K"),
        (12000, "M", 40, 2, 2, False, None),
        (None, None, None, 1, 1, True, "<=50K"),
    ]
    assert_rows(census.homogeneity_audit(spark, people), expected)


def test_suppression_by_generalization_level(spark, people):
    levels_df = census.generalization_sweep(spark, people).filter(
        "k = 3 AND zip_digits IN (2, 3) AND age_digits < 2"
    )
    expected = [
        (3, 2, 0, 6, 5, 5, 6),
        (3, 2, 1, 6, 4, 4, 6),
        (3, 3, 0, 6, 5, 5, 6),
        (3, 3, 1, 6, 3, 2, 3),
    ]
    assert_rows(levels_df, expected)


def test_group_statistics(spark, people):
    expected = [
        (1, "HS-grad", None, 4, 4, 34.75, False),
        (2, "HS-grad", "F", 3, 3, 33, False),
        (2, "HS-grad", "M", 1, 1, 40, True),
        (1, "9th", None, 1, 1, 41, True),
        (2, "9th", "M", 1, 1, 41, True),
        (1, "hs-grad", None, 1, 0, None, False),
        (2, "hs-grad", None, 1, 0, None, False),
    ]
    assert_rows(census.group_stats(spark, people), expected)


def test_differencing_attacks_on_sums_and_means(spark, people):
    by_name = [
        (1, 2, 120, 60, False),
        (2, 2, 120, 60, False),
        (3, 1, 141, 39, True),
        (5, 1, 139, 41, True),
    ]
    by_qis = [
        (1, 1, 150, 30, True),
        (2, 1, 150, 30, True),
        (3, 1, 141, 39, True),
        (4, 1, 140, 40, True),
    ]
    sums_df = (
        census.differencing_sum(spark, people).filter("sum_all = 180").drop("sum_all")
    )
    assert_rows(sums_df.filter("selector = 'name'").drop("selector"), by_name)
    assert_rows(sums_df.filter("selector = 'zip+dob+sex'").drop("selector"), by_qis)
    expected = [(row_id, 4, 34.75, 2, 39.5, 60, False) for row_id in (1, 2)]
    expected += [(3, 4, 34.75, 3, 100 / 3, 39, True), (5, 1, 41, 0, None, 41, True)]
    assert_rows(census.differencing_mean(spark, people), expected)


def test_hierarchy_exposure_profile(spark, make_tables):
    customers = records(
        "c_custkey c_nationkey c_acctbal c_mktsegment",
        *[
            (1, 1, 999.9, "A"),
            (2, 2, -998.5, "A"),
            (3, 1, 0.0, "B"),
            (4, 2, 5.0, "C"),
            (5, 1, 7.0, None),
        ],
        *[(6, 1, -999.5, "A"), (7, 9, math.inf, None)],
    )
    tables = make_tables(
        customer=customers, nation=records("n_nationkey n_regionkey", (1, 4), (2, 4))
    )
    expected = [
        (4, 0, 5, 3, 0.5, 2**1.5),
        (4, -1000, 1, 1, 1, 1),
        (None, None, 1, 0, None, None),
    ]
    assert_rows(census.hierarchy_exposure_profile(spark, tables), expected)


def test_file_audit_reports_per_file_and_combined_metrics(spark, tmp_path, output):
    def make_row(education, target, age=30):
        return f'"Doe, J",,,1,{age},F,{education},9,Divorced,,40,0,{target}'

    lines = [
        EXPORT_HEADER,
        make_row("x", "low"),
        make_row("x", ""),
        "",
        make_row("y", "low"),
        make_row("x", "low", "old"),
        "cut,off",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text(
        "\r\n".join([EXPORT_HEADER, make_row("x", "high"), ""])
    )
    (tmp_path / "notes.txt").write_text("not an export")
    report_df = census.census_file_audit(spark, str(tmp_path), output=output)
    expected = [
        ("a.csv", 5, 2, 2, 1, 3, 3, 2),
        ("b.csv", 1, 0, 1, 1, 1, 1, 1),
        (None, 6, 2, 2, 1, 1, 4, 1),
    ]
    assert_rows(
        report_df.selectExpr("right(file_name, 5)", "* EXCEPT (file_name)"), expected
    )
    single_file_df = census.census_file_audit(
        spark, str(tmp_path / "a.csv"), qis=("sex",), sensitive="education"
    )
    assert_rows(single_file_df.drop("file_name"), [(5, 2, 1, 3, 0, 3, 0)] * 2)


def test_hours_cdf_counts_whole_hours_below_each_threshold(spark, make_tables):
    hours = [(1, 1, -1), (2, 1, 9), (2, 1, 9), (3, 1, 10), (4, 1, 980), (5, 2, None)]
    rows = records("rec_num survmnth atothrs", *hours)
    tables = make_tables(labour_survey=[row | {"survyear": 2025} for row in rows])
    counts_df = (
        labour.hours_cdf_bucketed(spark, tables)
        .filter("threshold IN (0, 1, 2, 98)")
        .drop("survyear")
    )
    assert_rows(
        counts_df,
        [
            (1, 0, 1),
            (1, 1, 2),
            (1, 2, 3),
            (1, 98, 3),
            (2, 0, 0),
            (2, 1, 0),
            (2, 2, 0),
            (2, 98, 0),
        ],
    )


def test_secret_share_sums_and_inner_products(spark, make_tables):
    """Secret pairs (3, 4) and (8190, 5) use the polynomial secret + x + x². Record 3 is missing a share."""
    secrets = {(1, "a"): 3, (1, "b"): 4, (2, "a"): 8190, (2, "b"): 5, (3, "a"): 100}
    rows = [
        {
            "record_id": record_id,
            "pool_id": 1,
            "operand": operand,
            "x": x,
            "y": (secret + x + x * x) % 8191,
        }
        for (record_id, operand), secret in secrets.items()
        for x in range(1, 6)
    ]
    tables = make_tables(secret_shares=rows[:-1] * 2)
    sums_df = (
        shares.share_sum(spark, tables)
        .filter("operand = 'a'")
        .select("x", "records", "y", "total")
    )
    assert_rows(
        sums_df,
        [(1, 2, 6, 2), (2, 2, 14, 2), (3, 2, 26, 2), (4, 2, 42, 2), (5, 2, 62, 2)],
    )
    assert_rows(shares.share_inner_product(spark, tables), [(1, 2, 1, 7)])


def test_student_split_and_batch_predictions(spark, make_tables):
    image_rows = records(
        "image_id pixels label",
        (9, [0], 1),
        (2, [255], 2),
        (5, [0], 3),
        (1, [0], 10),
        (0, [], 1),
    )
    metadata = {"dataset": "d", "split": "test", "channels": 1, "height": 1, "width": 1}
    models = records(
        "teacher_no weights", (4, [0.0, 0.0, 1.0] + [0.0] * 7), (5, [9.0] + [0.0] * 9)
    )
    tables = make_tables(
        labelled_images=[row | metadata for row in image_rows],
        teacher_models=[row | {"dataset": "d", "bias": [0.0] * 10} for row in models],
    )
    expected = [(2, "d", "query", None), (5, "d", "eval", 3), (9, "d", "eval", 1)]
    assert_rows(images.student_split(spark, tables), expected)
    white_image_probs = [weight / (9 + math.e) for weight in (1, 1, math.e, *[1] * 7)]
    expected = [
        (2, "d", white_image_probs, 2),
        *((image_id, "d", [0.1] * 10, 0) for image_id in (1, 5, 9)),
    ]
    assert_rows(images.batch_predict(spark, tables), expected)


def test_argmax_labels_from_probabilities(spark, make_tables):
    cases = {
        0: [0.0, 0.5, 0.5] + [0.0] * 7,
        1: [1.0],
        2: [math.nan] + [0.0] * 9,
        3: None,
    }
    rows = [
        {"ensemble_id": 1, "image_id": 1, "teacher_no": i, "probs": probs}
        for i, probs in cases.items()
    ]
    labels_df = votes.argmax_labels(
        spark, make_tables(teacher_predictions=rows * 2)
    ).drop("ensemble_id", "image_id")
    assert_rows(
        labels_df, [(0, 1, 0.5), (1, None, None), (2, None, None), (3, None, None)]
    )


def test_worst_case_calibration_counts_queries_below_required_sigma(spark, make_tables):
    sigmas = [30.9] * 100 + [31.0] * 200 + [58.0] * 300 + [220.0] * 400
    rows = [
        {"query_id": n, "labelling_id": 1, "sigma": sigma, "votes": [1] * 10}
        for n, sigma in enumerate(sigmas)
    ]
    calibration_df = votes.calibrate_sigma_worst_case(
        spark, make_tables(saved_votes=rows + rows[:50])
    )
    expected = [(1, 219.1608, 600), (4, 57.9955, 300), (8, 30.9078, 100)]
    assert_rows(
        calibration_df.select("target_eps", "needed_sigma", "queries_below"),
        expected,
        1e-5,
    )


def test_privacy_cost_summary_and_grid_domains(spark, make_tables):
    results = records(
        "study_id dataset method status epochs target_eps achieved_eps best_accuracy",
        (1, "d", "sgd", "OK", 10, None, None, 0.8),
        (1, "d", "sgd", "OK", 50, None, None, 0.9),
        (1, "d", "dpsgd", "OK", 10, 1.0, 1.0, 0.7),
        (1, "d", "dpsgd", "OK", 50, 1.0, 1.01, 0.85),
        (1, "d", "dpsgd", "FAIL", 99, 1.0, 1.0, 0.99),
        (1, "e", "dpsgd", "OK", 5, 1.0, 1.0, 0.5),
        (2, "d", "sgd", "OK", None, None, None, 0.6),
        (2, "d", "dpsgd", "OK", None, 1.0, 0.5, 0.5),
    )
    tables = make_tables(
        run_results=[row | {"run_id": run_id} for run_id, row in enumerate(results)]
    )
    assert_rows(
        runs.privacy_cost_summary(spark, tables), [("d", "dpsgd", 1, 2, 0.6, 15, 15)]
    )
    epochs_df = (
        runs.grid_domains(spark, tables)
        .filter("parameter = 'epochs'")
        .drop("parameter")
    )
    assert_rows(
        epochs_df,
        [
            (1, "d", [10, 50], 10, 50),
            (1, "e", [5], 5, 5),
            (1, None, [5, 10, 50], 5, 50),
        ],
    )

"""Edge-case tests for jobs that cannot be expressed in SQL.

Inputs are a few synthetic rows with nulls, duplicates, extreme values and out-of-domain codes.
Privacy budgets are large enough to make noise negligible, so results can be compared with exact values.
"""

import math

import numpy as np
import pytest

from tests.support import assert_rows, collect_by_key, read_rows, collect_rows
from veilframe.plans import census, images, labour, shares, votes

NO_NOISE_EPSILON = 1e20
MAX_LONG = 2**63 - 1


@pytest.fixture
def respondents(make_tables):
    columns = ["rec_num", "prov", "noc_43", "atothrs", "hrlyearn", "paidot", "unpaidot"]
    rows = [
        (MAX_LONG, 1, 43, 400, 5000, 8190, 8190),
        (-MAX_LONG, 1, 43, -10, 5001, -3, 0),
        (0, 1, None, 988, MAX_LONG, 2**31 - 1, 1),
        (1, 1, 44, 989, -100, None, 5),
        (2, 1, 0, None, None, 5, None),
        (3, 11, 1, 0, 9000, None, None),
        (4, None, -1, 0, 9000, None, None),
    ]
    return make_tables(
        labour_survey=[dict(zip(columns, row)) for row in rows + rows[:1] * 20]
    )


@pytest.fixture
def pictures(make_tables):
    """Create ten valid two-pixel images per split, labelled by the index of the brighter pixel, plus invalid ones."""
    valid = [([200, 10 * i], 0) if i % 2 else ([10 * i, 200], 1) for i in range(10)]
    invalid = [
        (None, 0),
        ([1], 0),
        ([1, 2, 3], 0),
        ([90, 90], None),
        ([90, 90], 10),
        ([90, 90], -1),
    ]
    cases = [(split, *case) for split in ("train", "test") for case in invalid + valid]
    shape = {"dataset": "", "channels": 1, "height": 1, "width": 2}
    rows = [
        {
            "image_id": (i - 16) * 2**58,
            "split": split,
            "pixels": pixels,
            "label": label,
            **shape,
        }
        for i, (split, pixels, label) in enumerate(cases)
    ]
    model = {
        "dataset": "",
        "weights": [9.0, 0.0, 0.0, 9.0] + [0.0] * 16,
        "bias": [0.0] * 10,
    }
    models = [
        {**model, "teacher_no": 7},
        {**model, "teacher_no": 9},
        {**model, "teacher_no": 5, "weights": [0.0] * 20},
    ]
    return make_tables(labelled_images=rows[::-1], teacher_models=models)


def test_counts_and_means(spark, respondents):
    counts = labour.laplace_release(spark, respondents, epsilon=NO_NOISE_EPSILON)
    assert_rows(counts.filter("noisy_count > 0.5").drop("noise_scale"), [(1, 43, 2)])
    counts_above = labour.dp_count_above(
        spark, respondents, epsilon_per_cap=NO_NOISE_EPSILON
    ).filter("noisy_count > 0.5")
    assert_rows(
        counts_above.drop("noise_scale"),
        [(1, 50, 2), (1, 100, 1), (1, 200, 1), (1, 250, 1)],
    )
    empty_provinces = [(province, 0, 0, 0) for province in range(2, 11)]
    assert_rows(
        labour.dp_mean(spark, respondents, epsilon=NO_NOISE_EPSILON),
        [(1, 330.01, 4, 330.01 / 4), *empty_provinces],
    )


def test_cdf_releases(spark, respondents):
    expected = [
        (
            province,
            threshold,
            (province == 1) * sum(hours < threshold for hours in (-10, 400, 988)),
        )
        for province in range(1, 11)
        for threshold in range(990)
    ]
    assert_rows(
        labour.dp_cdf_laplace(spark, respondents, epsilon=NO_NOISE_EPSILON).drop(
            "noise_scale"
        ),
        expected,
    )
    assert_rows(
        labour.dp_cdf_renyi(spark, respondents, budget=NO_NOISE_EPSILON**2).drop(
            "sigma", "epsilon"
        ),
        expected,
    )
    sigma = labour.dp_cdf_gaussian(spark, respondents).first().sigma
    assert sigma == pytest.approx(math.sqrt(1980 * math.log(1.25 * 7**2 / 0.9)))
    totals = labour.release_error(spark, respondents).select("thresholds", "true_total")
    assert_rows(totals, [(990, 990 + 2 * 989 + 589 + 1), (99, 99 + 2 * 98 + 58)] * 2)


def test_survey_release_wage_statistics(spark, respondents):
    release = labour.survey_private_release(
        spark, respondents, wage_epsilon=NO_NOISE_EPSILON
    ).filter("statistic LIKE 'wage%'")
    assert_rows(
        release.select("cutoff", "value"),
        [(0, 510.01 / 6), (50, 4), (100, 1), (200, 1), (250, 1)],
    )


def test_occupation_study(spark, respondents):
    study = (
        labour.ldp_occupation_study(spark, respondents, flip_probability=0)
        .filter("estimate != 0")
        .drop("epsilon")
    )
    assert_rows(study, [(0, 5, 2, 2), (1, 5, 1, 1), (43, 5, 2, 2)])


def test_negative_and_large_secrets(spark, respondents):
    sums = shares.shared_sum_roundtrip(spark, respondents).drop("shares")
    assert_rows(
        sums,
        [
            (MAX_LONG, 1, 0),
            (-MAX_LONG, 8190, 8190),
            (0, (2**31 + 1) % 8191, (2**31 + 2) % 8191),
        ],
    )
    shares_by_key = collect_by_key(
        shares.share_column(spark, respondents), "rec_num", "x"
    )
    y1, y2, y3 = (shares_by_key[-MAX_LONG, x].y for x in (1, 2, 3))
    assert len(shares_by_key) == 30 and (3 * y1 - 3 * y2 + y3) % 8191 == 8191 - 10


def test_uniqueness_scan_distinguishes_nulls_empty_strings_and_column_positions(
    spark, make_tables
):
    pairs = [
        ("a", None),
        (None, "a"),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("A", None),
        ("a", None),
    ]
    tables = make_tables(
        census_people=[
            {"row_id": i, "dob": a, "sex": b} for i, (a, b) in enumerate(pairs)
        ]
    )
    scan = census.approx_uniqueness_scan(
        spark, tables, attributes=("dob", "sex")
    ).select("qi_set", "approx_classes")
    assert_rows(scan, [("dob", 4), ("sex", 3), ("dob+sex", 6)])


def test_income_models_clamp_features_and_skip_unknown_incomes(spark, make_tables):
    people = [
        {"target": ">50K", "age": MAX_LONG},
        {"target": "<=50K", "hours_per_week": -(2**31)},
    ]
    people += [{"target": target, "age": 30} for target in (None, ">50k", " <=50K")]
    tables = make_tables(
        census_people=[{"row_id": i, **person} for i, person in enumerate(people)]
    )
    unclipped = np.array([0, 0.75, 0, 0.75, 0])
    clipped = unclipped / math.sqrt(2.5)
    assert census.logistic_descent(
        spark, tables, iterations=1
    ).first().weights == pytest.approx(unclipped)
    rdp_result = census.rdp_gradient_descent(
        spark, tables, budgets=(NO_NOISE_EPSILON**2,), iterations=1, step_size=1
    )
    assert rdp_result.first().weights == pytest.approx(clipped)
    dpsgd_result = census.dpsgd_logistic(
        spark, tables, targets=(NO_NOISE_EPSILON**2,), epochs=1, sample_rate=1.0
    )
    assert_rows(dpsgd_result.select("examples", "weights"), [(2, clipped.tolist())])


def test_teachers_and_students_use_only_valid_images(spark, pictures):
    shards = (
        images.teacher_shards(spark, pictures, teachers=3)
        .orderBy("image_id")
        .select("teacher_no")
    )
    assert [teacher for (teacher,) in collect_rows(shards)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        None,
    ]
    teachers = images.train_teachers(spark, pictures, teachers=2).drop("dataset")
    assert_rows(
        teachers,
        [
            (0, 5, -10 * 2**58, -6 * 2**58, 10, 1.0),
            (1, 5, -5 * 2**58, -(2**58), 10, 1.0),
        ],
    )
    transfer = images.teacher_student_run(spark, pictures, teachers=3, sigma=0.01).drop(
        "epsilon_worst_case", "epsilon"
    )
    assert_rows(transfer, [("", 3, 5, 5, 1.0, 1.0)])


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (images.sgd_sweep, {"epochs": (2,)}),
        (images.dpsgd_sweep, {"epochs": (2,), "targets": (8.0,)}),
        (
            images.teacher_student_sweep,
            {"teachers": (2,), "teacher_epochs": (2,), "targets": (1.0,)},
        ),
    ],
)
def test_mixed_image_sizes_fail_only_the_affected_dataset(
    spark, pictures, make_tables, job, settings
):
    rows = read_rows(pictures, "labelled_images")
    mixed_rows = [
        {**row, "dataset": "mixed", "image_id": row["image_id"] + 1} for row in rows
    ]
    for row in mixed_rows[::2]:
        row.update(width=3, pixels=[1, 2, 3])
    results = job(spark, make_tables(labelled_images=rows + mixed_rows), **settings)
    assert_rows(results.select("dataset", "status"), [("", "OK"), ("mixed", "FAIL")])


def test_saved_teachers_break_ties_by_lowest_label_and_gradient_uses_lowest_teacher_no(
    spark, pictures
):
    labels = (
        images.student_labels(spark, pictures, sigma=0.01)
        .orderBy("image_id")
        .select("votes", "noisy_label")
    )
    assert collect_rows(labels) == ([([1, 2] + [0] * 8, 1), ([3] + [0] * 9, 0)] * 3)[:5]
    gradient = images.dp_gradient(
        spark, pictures, clip_norm=100, noise_multiplier=1 / NO_NOISE_EPSILON
    ).filter("input_no = 2")
    expected = [(label, 10, 0, -4.0 if label < 2 else 1.0) for label in range(10)]
    assert_rows(gradient.drop("dataset", "input_no"), expected)


def test_votes_are_deduplicated_for_any_teacher_no(spark, make_tables):
    teacher_votes = {-(2**31): 1, -1: 1, 0: 2, 63: 1, 64: None, 2**31 - 1: 2}
    predictions = [
        {
            "ensemble_id": 1,
            "image_id": image_id,
            "teacher_no": teacher,
            "probs": vote and np.eye(10)[vote].tolist(),
        }
        for image_id in (1, 2, 3)
        for teacher, vote in teacher_votes.items()
    ]
    labels = [{"image_id": 1, "label": 1}, {"image_id": 2, "label": 10}]
    tables = make_tables(teacher_predictions=predictions * 3, labelled_images=labels)
    expected = [
        (1, teacher, int(bool(vote)), int(vote == 1))
        for teacher, vote in teacher_votes.items()
    ]
    assert_rows(votes.teacher_accuracy(spark, tables).drop("accuracy"), expected)
    tradeoff = votes.label_noise_tradeoff(spark, tables, sigmas=(0.01,)).drop(
        "epsilon_worst_case"
    )
    assert_rows(tradeoff, [(1, 0.01, 1, 1.0, 1.0)])

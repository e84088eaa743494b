"""Tests for interpolation and method comparison on grids small enough to verify by hand."""

from tests.support import assert_rows
from veilframe.operators.interpolation import interpolate
from veilframe.plans import runs
from veilframe.runtime import create_local_table


def test_1d_interpolation_uses_smoothstep_and_clamps(spark):
    points = [("a", 10, 1.0), ("a", 50, 5.0), ("a", 100, None), (None, 20, 7.0)]
    estimates = interpolate(
        create_local_table(spark, points, "s string, e int, v double"),
        ["s"],
        {"e": [5, 20, 50, 75]},
        ["v"],
    )
    weight = 0.25**2 * (3 - 2 * 0.25)
    expected = [
        ("a", 5, True, 1.0),
        ("a", 20, False, 1 + 4 * weight),
        ("a", 50, False, 5.0),
        ("a", 75, False, None),
    ]
    assert_rows(
        estimates,
        expected + [(None, query, query != 20, 7.0) for query in (5, 20, 50, 75)],
    )


def test_3d_interpolation_with_and_without_missing_corner(spark):
    corners = [
        (s, x, y, z, float(x + 10 * y + 100 * z))
        for s in (1, 2)
        for x in (0, 2)
        for y in (0, 2)
        for z in (0, 2)
    ]
    grid_df = create_local_table(
        spark, corners[:-1], "s int, x int, y int, z int, v double"
    )
    estimates = interpolate(grid_df, ["s"], {"x": [1], "y": [1], "z": [9]}, ["v"])
    assert_rows(estimates, [(1, 1, 1, 9, True, 211.0), (2, 1, 1, 9, True, None)])


def test_comparison_uses_latest_run_and_rounds_half_up(spark, make_tables):
    base_row = {
        "study_id": 1,
        "dataset": "d",
        "epochs": 5,
        "status": "OK",
        "target_eps": 1.0,
        "train_rows": 25,
    }
    run_specs = [
        ("dpsgd", None, 0.9),
        ("dpsgd", 3, 0.5),
        ("ensemble", 10, 0.2),
        ("ensemble", 0, 0.25),
        ("ensemble", None, 1.0),
    ]
    rows = [
        {
            "run_id": i,
            "method": method,
            "nb_teachers": num_teachers,
            "best_accuracy": accuracy,
            **base_row,
        }
        for i, (method, num_teachers, accuracy) in enumerate(run_specs)
    ]
    comparison = runs.method_comparison(spark, make_tables(run_results=rows)).drop(
        *base_row
    )
    assert_rows(
        comparison,
        [(10, 0.5, 0.2, None, 30.0, True, 3), (0, 0.5, 0.25, None, 25.0, False, None)],
    )

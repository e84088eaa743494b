"""Test whitening and its SVD solver against NumPy decompositions and exact arithmetic."""

import math

import numpy as np
import pytest

from tests.support import assert_rows, read_rows
from veilframe import runtime
from veilframe.llm import jobs
from veilframe.llm.bidiagonal import (
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)
from veilframe.llm.whitening import Whitening, fit_whitening, identity_error, whiten
from veilframe.runtime import create_local_table

SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "graded": np.geomspace(1, 1e-9, 30),
    "all equal": np.ones(24),
    "tied": np.repeat([3.0, 2.0, 1.0], 7),
    "nearly tied": 1 + np.geomspace(1e-15, 1e-3, 25),
    "deficient": np.array([2.0, 2.0, 1.0, 0.0, 0.0, 0.0]),
    "single": np.array([5.0]),
}


def make_embeddings_df(spark, rows):
    rows = [(vec_id, row, "clash") for vec_id, row in enumerate(rows)]
    return create_local_table(
        spark, rows, "vec_id long, embedding array<double>, whitened string"
    )


@pytest.mark.parametrize("turned", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_solver_recovers_known_spectrum_with_orthonormal_vectors(name, turned):
    expected = np.sort(SPECTRA[name])[::-1]
    rng = np.random.default_rng(1)
    left, right = (
        np.linalg.qr(rng.normal(size=(len(expected), len(expected))))[0]
        for _ in range(2)
    )
    matrix = left * expected @ right if turned else np.diag(rng.permutation(expected))
    diagonal, superdiagonal, basis = bidiagonalize(matrix)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    rank = np.count_nonzero(expected)
    assert np.sqrt(eigenvalues) == pytest.approx(expected, abs=1e-13)
    vectors = basis @ right_singular_vectors(
        diagonal, superdiagonal, eigenvalues[:rank]
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(rank), abs=1e-13)
    assert matrix.T @ matrix @ vectors == pytest.approx(
        vectors * eigenvalues[:rank], abs=1e-11
    )


def test_tiny_singular_values_retain_relative_accuracy():
    """The singular values and the diagonal have equal products; squaring the matrix misses this by orders of magnitude."""
    diagonal = np.geomspace(1e-60, 1, 12)
    eigenvalues = squared_singular_values(diagonal, 3 * diagonal[1:])
    assert np.log(eigenvalues).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-11
    )


def test_job_matches_eigendecomposition(spark, small):
    rows = sorted(read_rows(small, "embeddings"), key=lambda row: row["vec_id"])
    x = (
        np.floor(64 * np.array([row["embedding"] for row in rows], float)).astype(
            np.int64
        )
        + 1_000_000
    )
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    expected = (x - x.mean(axis=0)) @ eigenvectors[:, :32] / np.sqrt(eigenvalues[:32])

    result = (
        jobs.whitened_embeddings(spark, small).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: np.asarray(result[name]).reshape(len(x), 32)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0))
            - expected
        ).max()
        < 1e-8
    )
    assert actual["explained"][0] == pytest.approx(eigenvalues[:32] / eigenvalues.sum())
    assert 0 < actual["identity_error"].max() < 1e-12


def test_tree_reduction_of_triangular_factors_gives_same_model(spark, monkeypatch):
    rows = (
        np.random.default_rng(2).normal(size=(300, 5)) * np.geomspace(1, 1e-7, 5) + 1000
    ).tolist()
    df = make_embeddings_df(spark, rows).repartition(9)
    direct_model = fit_whitening(df, 5)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    tree_model = fit_whitening(df, 5)
    assert (
        tree_model.variances == pytest.approx(direct_model.variances, rel=1e-9, abs=0)
        and tree_model.variances[-1] < 1e-13
    )
    assert (
        tree_model.directions == pytest.approx(direct_model.directions)
        and identity_error(df, tree_model) < 1e-9
    )
    assert identity_error(
        make_embeddings_df(spark, (2 * np.array(rows)).tolist()), tree_model
    ) == pytest.approx(3, rel=1e-4)


def test_drops_invalid_vectors_and_keeps_null_and_duplicate_ids(spark):
    valid = [[1.0, 7.0, 0.0], [-1.0, 7.0, 0.0], [0.0, 7.0, 2.0], [0.0, 7.0, -2.0]] * 2
    invalid = [
        None,
        [],
        [1.0] * 5000,
        *([1.0, 2.0, entry] for entry in (None, math.nan, math.inf, -math.inf)),
    ]
    df = make_embeddings_df(spark, valid + invalid).selectExpr(
        "nullif(vec_id % 4, 0) AS `a.id`", "embedding AS pos", "whitened"
    )
    model = fit_whitening(df, 32, vector_col="pos")
    sqrt2 = math.sqrt(2)
    assert (model.count, model.explained.tolist()) == (8, pytest.approx([0.8, 0.2, 0]))
    expected = [
        (None, [0.0, sqrt2, 0.0]),
        (1, [0.0, -sqrt2, 0.0]),
        (2, [sqrt2, 0.0, 0.0]),
        (3, [-sqrt2, 0.0, 0.0]),
    ]
    assert_rows(
        whiten(df, model, id_col="a.id", vector_col="pos").drop("embedding"),
        expected * 2,
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([None], []),
        ([[0.5]], [(0, 1, 1, 0, 0.0, 0.0)]),
        ([[-1e30], [1e30]], [(0, 1, 2, None, -1.0, 1.0), (1, 1, 2, None, 1.0, 1.0)]),
    ],
)
def test_job_handles_empty_input_single_vector_and_extreme_values(
    spark, tmp_path, rows, expected
):
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows(
        jobs.whitened_embeddings(spark, str(tmp_path)).drop("identity_error"), expected
    )


def test_saved_model_round_trips_and_can_be_overwritten_by_empty_model(spark, output):
    train_df, test_df = (
        make_embeddings_df(spark, rows.tolist())
        for rows in np.random.default_rng(5).normal(size=(2, 50, 6))
    )
    model = fit_whitening(train_df, 4)
    model.save(spark, output)
    assert_rows(
        whiten(test_df, Whitening.load(spark, output)),
        whiten(test_df, model).collect(),
        tolerance=0,
    )
    fit_whitening(make_embeddings_df(spark, []), 4).save(spark, output)
    empty_model = Whitening.load(spark, output)
    assert (
        empty_model.count,
        empty_model.directions.shape,
        whiten(test_df, empty_model).collect(),
    ) == (0, (0, 0), [])

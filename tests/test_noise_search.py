"""Tests for the noise search algorithm on epsilon curves with known solutions."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from veilframe.accounting.noise_search import (
    SIGMA_PRECISION,
    Search,
    Trial,
    lattice_index,
    lattice_sigma,
)


def run_search(epsilon_fn, target, initial_sigma, tolerance=0.01):
    search = Search(
        target, tolerance, 1.0, initial_sigma, None, Trial(900.0, epsilon_fn(900.0))
    )
    search.advance()
    while search.trials:
        search.advance([Trial(sigma, epsilon_fn(sigma)) for sigma in search.trials])
    return search


def is_converged(search):
    gap = search.best.sigma - search.failed.sigma
    return (
        search.target - search.best.epsilon <= search.tolerance
        or gap <= max(search.best.sigma / 100, 0.02) + 1e-9
    )


def test_lattice_sigmas_have_two_decimals_and_spacing_within_precision():
    for index in range(1, 1500):
        sigma = lattice_sigma(index)
        next_sigma = lattice_sigma(index + 1)
        assert (
            sigma == round(sigma, 2)
            and 0 < next_sigma - sigma <= max(sigma * SIGMA_PRECISION, 0.01) + 1e-9
        )
        assert (lattice_index(sigma), lattice_index(sigma + 0.001)) == (
            index,
            index + 1,
        )


@given(
    st.floats(1.5, 400),
    st.floats(0.5, 2),
    st.floats(1, 500),
    st.sampled_from([1.0, 8.0]),
)
def test_search_converges_on_power_law_within_two_passes(
    solution, power, initial_sigma, target
):
    search = run_search(
        lambda sigma: target * (solution / sigma) ** power,
        target,
        initial_sigma,
        tolerance=0.05 * target,
    )
    assert search.passes <= 2 and search.best.epsilon <= target and is_converged(search)


@given(st.floats(1.5, 400), st.floats(1, 500), st.floats(1.01, 50))
def test_search_brackets_discontinuity_across_target(
    threshold, initial_sigma, high_epsilon
):
    search = run_search(
        lambda sigma: high_epsilon if sigma < threshold else 0.5, 1.0, initial_sigma
    )
    assert (
        search.failed.sigma < threshold <= search.best.sigma
        and is_converged(search)
        and search.passes <= 5
    )


def test_search_selects_upper_crossing_of_non_monotonic_curve():
    search = run_search(lambda sigma: min(sigma / 3, 40 / sigma), 1.0, 50.0)
    assert (
        search.best.sigma == pytest.approx(40, rel=0.011) and search.best.epsilon <= 1
    )


def test_search_returns_min_sigma_when_curve_is_below_target():
    search = run_search(lambda sigma: 0.5 / sigma, 1.0, 30.0)
    assert (search.failed, search.best.sigma, search.passes) == (None, 1.0, 1)

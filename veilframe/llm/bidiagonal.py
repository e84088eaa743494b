"""Singular values and right singular vectors of a small square matrix, computed via bidiagonalization.

Singular values are computed with dqds (Fernando and Parlett 1994), and vectors with twisted factorizations (Dhillon and
Parlett 2004). Neither forms the Gram matrix, so small singular values retain their precision. A bidiagonal matrix B is
represented by its ``diagonal`` and ``superdiagonal``, or by their squares, ``q`` and ``e``.
"""

import math
import sys

import numpy as np

_EPSILON = sys.float_info.epsilon
# Deflation tolerance: an entry of e this small relative to the surrounding values is treated as zero.
_NEGLIGIBLE = (10 * _EPSILON) ** 2
# Eigenvalues within this relative gap form a cluster, whose eigenvectors a single twist index cannot separate.
_CLUSTER_GAP = 1e-6
# Relative shift applied when factorizing for a cluster, so that its eigenvalues are weighted about equally.
_CLUSTER_SHIFT = 1e-13


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return u such that the reflection I - u u^T maps ``vector`` onto the first axis, or zeros if already aligned."""
    reflector = np.zeros_like(vector)
    if vector[1:].any():
        reflector += vector / np.abs(vector).max()
        reflector[0] += math.copysign(np.linalg.norm(reflector), reflector[0])
        reflector *= math.sqrt(2) / np.linalg.norm(reflector)
    return reflector


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize matrix = U B V^T with Householder reflections. Return B's diagonal and superdiagonal, and orthogonal V."""
    work = matrix.astype(float)
    basis = np.eye(len(matrix))
    for i in range(len(matrix) - 1):
        reflector = _householder_vector(work[i:, i])
        work[i:, i:] -= np.outer(reflector, reflector @ work[i:, i:])
        reflector = _householder_vector(work[i, i + 1 :])
        for submatrix in work[i:, i + 1 :], basis[:, i + 1 :]:
            submatrix -= np.outer(submatrix @ reflector, reflector)
    return work.diagonal(), work.diagonal(1), basis


def _qd_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds transform, reducing the eigenvalues by ``shift``. Return None if any would become negative."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        pivot = q_next * (pivot / new_q[-1]) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None


def _candidate_shifts(q: list[float], e: list[float]) -> list[float]:
    """Return the shifts to try, in order: an estimate of the smallest eigenvalue, its Newton lower bound, and zero."""
    if min(q) == 0:
        return [0.0]
    inverse_diagonal = [1 / q[0]]
    for e_i, q_next in zip(e, q[1:]):
        inverse_diagonal.append((1 + e_i * inverse_diagonal[-1]) / q_next)
    lower_bound = (1 - 4 * len(q) * _EPSILON) / sum(inverse_diagonal)
    upper_bound = 1 / max(inverse_diagonal)
    return [max(lower_bound, upper_bound / 2), lower_bound, 0.0]


def squared_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Return the eigenvalues of B^T B in descending order, each to nearly full relative accuracy."""
    eigenvalues = []
    pending = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while pending:
        q, e, total_shift = pending.pop()
        pivot = q[0]
        for i, e_i in enumerate(e):
            if e_i <= _NEGLIGIBLE * max(pivot, total_shift):
                pending += [
                    (q[: i + 1], e[:i], total_shift),
                    (q[i + 1 :], e[i + 1 :], total_shift),
                ]
                break
            pivot = q[i + 1] * (pivot / (pivot + e_i))
        else:
            if e:
                attempts = (
                    (_qd_step(q, e, shift), shift) for shift in _candidate_shifts(q, e)
                )
                pending.append(
                    next(
                        (*arrays, total_shift + shift)
                        for arrays, shift in attempts
                        if arrays
                    )
                )
            else:
                eigenvalues.append(total_shift + q[0])
    return np.sort(eigenvalues)[::-1]


class _TwistedFactorization:
    """Top-down and bottom-up factorizations of B^T B - shift * I, which can be combined at any twist index."""

    def __init__(self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float):
        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        products = (diagonal[:-1] * superdiagonal).tolist()
        size, tiny = len(q), shift * _EPSILON**2
        top_down = [-shift] * size
        bottom_up = [q[-1] - shift] * size
        self._upward, self._downward = np.zeros((2, size - 1))
        for i in range(size - 1):
            pivot = q[i] + top_down[i] or tiny
            self._upward[i], top_down[i + 1] = (
                -products[i] / pivot,
                e[i] * (top_down[i] / pivot) - shift,
            )
        for i in reversed(range(size - 1)):
            pivot = e[i] + bottom_up[i + 1] or tiny
            self._downward[i], bottom_up[i] = (
                -products[i] / pivot,
                q[i] * (bottom_up[i + 1] / pivot) - shift,
            )
        self.residuals = np.array(
            [top + bottom + shift or tiny for top, bottom in zip(top_down, bottom_up)]
        )

    def solution(self, twist_index: int) -> np.ndarray:
        """Solve for the vector that is 1 at ``twist_index`` and has a zero residual in every other row."""
        prefix = np.cumprod(self._upward[:twist_index][::-1])[::-1]
        return np.concatenate([prefix, [1.0], np.cumprod(self._downward[twist_index:])])


def right_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return orthonormal eigenvectors of B^T B, as columns, for its leading positive ``eigenvalues``.

    An isolated eigenvalue uses the twist index with the smallest residual. For a clustered one, the solutions at all
    twist indices form the inverse of the shifted matrix, and the column with the largest component orthogonal to the
    previous eigenvectors is selected.
    """
    vectors = np.zeros((len(diagonal), len(eigenvalues)))
    for i, eigenvalue in enumerate(eigenvalues.tolist()):
        previous_vectors = vectors[:, :i]
        if i and eigenvalues[i - 1] < eigenvalue * (1 + _CLUSTER_GAP):
            factors = _TwistedFactorization(
                diagonal, superdiagonal, eigenvalue * (1 - _CLUSTER_SHIFT)
            )
            inverse = np.column_stack(
                list(map(factors.solution, range(len(diagonal))))
            ) * (eigenvalue / factors.residuals)
            orthogonal_components = inverse - previous_vectors @ (
                previous_vectors.T @ inverse
            )
            vector = (
                inverse
                @ orthogonal_components[
                    :, np.linalg.norm(orthogonal_components, axis=0).argmax()
                ]
            )
        else:
            factors = _TwistedFactorization(diagonal, superdiagonal, eigenvalue)
            vector = factors.solution(np.abs(factors.residuals).argmin())
        for _ in range(2):
            vector -= previous_vectors @ (previous_vectors.T @ vector)
        vectors[:, i] = vector / np.linalg.norm(vector)
    return vectors

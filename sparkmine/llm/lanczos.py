"""Top singular vectors of a tall matrix X, computed by Golub-Kahan-Lanczos bidiagonalization.

The recurrence alternates two matrix-vector products, with full reorthogonalization of both results::

    alpha[j] * u[j]    = X v[j]  - beta[j - 1] * u[j - 1]
    beta[j] * v[j + 1] = X' u[j] - alpha[j] * v[j]

A left vector has one entry per row of X, so it is stored implicitly as the short vector ``w`` with ``u = X w``. Each
task recomputes its slice of ``u``. Both products of a step therefore take one pass, and executor failure loses no state.

``w`` would grow without bound if X were singular. As in damped LSQR (Paige and Saunders, TOMS 1982), X is therefore
augmented with a multiple of the identity. This shifts all squared singular values equally and leaves the right singular
vectors unchanged.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Given a matrix with rows w, returns the squared norms of the vectors u = X w and a matrix with rows X' u.
MatVecFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# Values below this threshold, relative to the matrix norm, are treated as rounding error.
_NOISE_FLOOR = 1e-14
_COLLINEARITY_TOLERANCE = 1e-10


class SingularTriplets(NamedTuple):
    """Descending squared singular values, their right vectors as rows, and whether they converged to rounding error."""

    squares: np.ndarray
    vectors: np.ndarray
    converged: bool


def compute_top_triplets(
    matvec: MatVecFn, dimension: int, sum_of_squares: float, count: int
) -> SingularTriplets:
    """Compute up to ``count`` top nonzero singular triplets. ``sum_of_squares`` is the squared Frobenius norm.

    A single run finds only one direction of a repeated singular value, depending on its starting vector. Two runs
    therefore share each pass over the data, and stop before ``dimension`` steps only if they converge to the same vectors.
    """
    if sum_of_squares == 0:
        return SingularTriplets(np.empty(0), np.empty((0, dimension)), True)
    runs = [Bidiagonalization(dimension, sum_of_squares, seed) for seed in range(2)]
    for _ in range(dimension):
        for run, *products in zip(runs, *matvec(np.array([run.probe for run in runs]))):
            run.advance(*products)
        result, reference = (run.triplets(count) for run in runs)
        if result.converged and len(result.squares) == len(reference.squares):
            cosines = np.einsum("ij,ij->i", result.vectors, reference.vectors)
            if np.all(1 - np.abs(cosines) < _COLLINEARITY_TOLERANCE):
                break
    return result


class Bidiagonalization:
    """State of one Lanczos run. ``X probe`` is the next left vector before reorthogonalization and normalization."""

    def __init__(self, dimension: int, sum_of_squares: float, seed: int) -> None:
        self.alphas: list[float] = []
        self.betas: list[float] = []
        self._size = math.sqrt(sum_of_squares)
        self._damping = sum_of_squares / dimension
        self._random = np.random.default_rng(seed)
        # These hold v, w and X' u respectively, with one row per step.
        self._right = self._left = self._returned = np.empty((0, dimension))
        self.probe = self._next_right = self._fresh_direction()

    def advance(self, squared_norm: float, gram_product: np.ndarray) -> None:
        """Run one Lanczos step, given the squared norm of ``u = X probe`` and the product ``X' u``."""
        gram_product = gram_product + self._damping * self.probe
        coefficients = self._left @ gram_product
        alpha = math.sqrt(
            squared_norm
            + self._damping * (self.probe @ self.probe)
            - coefficients @ coefficients
        )
        self._right = np.vstack([self._right, self._next_right])
        self._left = np.vstack(
            [self._left, (self.probe - coefficients @ self._left) / alpha]
        )
        self._returned = np.vstack(
            [self._returned, (gram_product - coefficients @ self._returned) / alpha]
        )

        residual = self._orthogonalized(self._returned[-1] - alpha * self._next_right)
        beta = float(np.linalg.norm(residual))
        if beta > _NOISE_FLOOR * self._size:
            self._next_right = residual / beta
        else:
            beta = 0.0
            if len(self._right) < len(residual):
                self._next_right = self._fresh_direction()
        self.alphas.append(alpha)
        self.betas.append(beta)
        self.probe = self._next_right - beta * self._left[-1]

    def triplets(self, count: int) -> SingularTriplets:
        """Estimate the top singular triplets from the SVD of the current bidiagonal matrix."""
        left, values, right = np.linalg.svd(
            np.diag(self.alphas) + np.diag(self.betas[:-1], 1)
        )
        squares = values[:count] ** 2 - self._damping
        squares = squares[squares > _NOISE_FLOOR * self._size**2]
        residuals = self.betas[-1] * np.abs(left[-1, :count])
        return SingularTriplets(
            squares,
            right[: len(squares)] @ self._right,
            bool(np.all(residuals <= _NOISE_FLOOR * values[0])),
        )

    def _orthogonalized(self, vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - (self._right @ vector) @ self._right
        return vector

    def _fresh_direction(self) -> np.ndarray:
        direction = self._orthogonalized(self._random.normal(size=self._right.shape[1]))
        return direction / np.linalg.norm(direction)

"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, the factorisation V - sI = LDL^T has as many positive eigenvalues in
D as V has above s. Bisection on these counts finds an interval that contains only the target
eigenvalue, and Rayleigh quotient iteration then converges cubically inside it. The iteration may
converge to any eigenvalue, so two more counts certify the index of the one it found. See
Parlett, "The Symmetric Eigenvalue Problem", chapters 3 and 4.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np

# The pivot ratio of Bunch and Kaufman (1977), which minimises the bound on element growth.
_PIVOT_RATIO = (1 + sqrt(17)) / 8
_EPSILON = np.finfo(float).eps
# Each attempt halves the interval, so this many attempts shrink it to a single value.
_ATTEMPTS, _STEPS = 64, 12


def positive_inertia(matrix: np.ndarray) -> int:
    """Count the positive eigenvalues of a symmetric matrix using D from its LDL^T factorisation.

    A shifted covariance is indefinite, so D needs 1x1 and 2x2 blocks for numerical stability.
    """
    submatrix, n_positive = matrix.astype(float), 0
    while len(submatrix):
        size = _select_pivot(submatrix)
        pivot = submatrix[:size, :size]
        lower_block = submatrix[size:, :size]
        submatrix = submatrix[size:, size:]
        # A 2x2 pivot always has a negative determinant, so it has one eigenvalue of each sign.
        n_positive += size == 2 or pivot[0, 0] > 0
        if lower_block.any():
            submatrix -= lower_block @ np.linalg.solve(pivot, lower_block.T)
    return int(n_positive)


def _select_pivot(matrix: np.ndarray) -> int:
    """Swap rows and columns in place so a stable pivot comes first, and return its block size."""
    diagonal = abs(matrix[0, 0])
    column = abs(matrix[1:, 0])
    if diagonal >= _PIVOT_RATIO * (column_max := column.max(initial=0)):
        return 1
    pivot_row = int(column.argmax()) + 1
    row_max = abs(np.delete(matrix[pivot_row], pivot_row)).max()
    if diagonal * row_max >= _PIVOT_RATIO * column_max**2:
        return 1
    size = 1 if abs(matrix[pivot_row, pivot_row]) >= _PIVOT_RATIO * row_max else 2
    swap_idx = [size - 1, pivot_row]
    matrix[swap_idx] = matrix[swap_idx[::-1]]
    matrix[:, swap_idx] = matrix[:, swap_idx[::-1]]
    return size


class Spectrum:
    """Eigensolver for a positive semi-definite matrix of trace 1, with cached inertia counts."""

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix
        self._identity = np.eye(len(matrix))
        # Tolerance: an upper bound on the rounding error in the eigenvalues.
        self.blur = 8 * sqrt(len(matrix)) * _EPSILON * np.linalg.norm(matrix)
        self._counts = {np.linalg.norm(matrix) + self.blur: 0}
        self._random = np.random.default_rng(0)
        self.rank = self.count_above(4 * self.blur)

    def count_above(self, shift: float) -> int:
        if shift not in self._counts:
            self._counts[shift] = positive_inertia(
                self._matrix - shift * self._identity
            )
        return self._counts[shift]

    def isolate(self, k: int) -> tuple[float, float]:
        """Return an interval containing only the ``k``-th largest eigenvalue and any ties."""
        while True:
            high = min(shift for shift, count in self._counts.items() if count < k)
            low = max(shift for shift in self._counts if shift < high)
            if self._counts[low] - self._counts[high] == 1 or high - low <= self.blur:
                return low, high
            self.count_above((low + high) / 2)

    def certifies(self, k: int, value: float) -> bool:
        """Return whether ``value`` is the ``k``-th largest eigenvalue, within tolerance."""
        return (
            self.count_above(value + self.blur)
            < k
            <= self.count_above(value - self.blur)
        )

    def eigenpair(self, k: int, basis: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the ``k``-th largest eigenvalue and a unit eigenvector.

        The vector is orthogonal to the rows of ``basis``. If the iteration converges to a
        neighbouring eigenvalue, it restarts in the half of the interval that contains the target.
        """
        for _ in range(_ATTEMPTS):
            low, high = self.isolate(k)
            midpoint = (low + high) / 2
            residual, value, vector = min(
                self.iterate(midpoint, basis), key=lambda step: step[0]
            )
            in_interval = low - self.blur <= value <= high + self.blur
            if in_interval and residual <= self.blur and self.certifies(k, value):
                return value, vector
            self.count_above(midpoint)
        raise ArithmeticError(f"eigenvalue {k} could not be certified")

    def iterate(self, shift: float, basis: np.ndarray) -> Iterator[tuple]:
        """Yield each step's residual, Rayleigh quotient and vector, stopping on convergence.

        The first steps use a fixed shift to move a random vector towards the nearest eigenvector.
        """
        vector = self._random.normal(size=len(self._matrix))
        prev_residual = np.inf
        for step in range(_STEPS):
            vector = self._solve(shift, vector)
            for _ in range(2):
                vector -= basis.T @ (basis @ vector)
                vector /= np.linalg.norm(vector)
            product = self._matrix @ vector
            quotient = float(vector @ product)
            residual = float(np.linalg.norm(product - quotient * vector))
            yield residual, quotient, vector
            if (
                prev_residual / 2 <= residual <= self.blur
                or residual <= self.blur * _EPSILON
            ):
                return
            shift = quotient if step >= 2 else shift
            prev_residual = residual

    def _solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            return np.linalg.solve(self._matrix - shift * self._identity, vector)
        except np.linalg.LinAlgError:
            # The shift is exactly an eigenvalue, so perturb it to avoid a singular system.
            return self._solve(shift + self.blur / 4, vector)


def leading_eigenpairs(
    covariance: np.ndarray, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_components`` eigenvalues, descending, and their unit eigenvectors as rows.

    Numerically zero eigenvalues are omitted, and repeated eigenvalues get mutually orthogonal
    vectors. The largest-magnitude entry of each vector is positive.
    """
    values = []
    vectors = np.empty((0, len(covariance)))
    if (trace := np.trace(covariance)) > 0:
        spectrum = Spectrum(covariance / trace)
        for k in range(1, min(max_components, spectrum.rank) + 1):
            value, vector = spectrum.eigenpair(k, vectors)
            values.append(value * trace)
            vectors = np.vstack(
                [vectors, vector * np.sign(vector[abs(vector).argmax()])]
            )
    return np.array(values), vectors

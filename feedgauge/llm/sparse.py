"""A sparse matrix, and a minimiser for smooth convex losses with a lasso penalty."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_ENTRY_BATCH_SIZE = 1 << 19
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with ``values`` indexed by ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, matrix: np.ndarray | SparseMatrix) -> SparseMatrix:
        """Convert a dense matrix to sparse format. Sparse input is returned unchanged."""
        return (
            matrix
            if isinstance(matrix, cls)
            else cls(*np.nonzero(matrix), matrix[matrix != 0], matrix.shape)
        )

    def row_sums(self, column_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return ``matrix @ column_weights``, with the stored values raised to ``power``."""
        return self._sums(column_weights, self.columns, self.rows, self.shape[0], power)

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return ``row_weights @ matrix``, with the stored values raised to ``power``."""
        return self._sums(row_weights, self.rows, self.columns, self.shape[1], power)

    def only(self, column_mask: np.ndarray) -> SparseMatrix:
        """Select the columns where ``column_mask`` is true."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        rows = self.rows[entry_mask].astype(np.intp)
        values = self.values[entry_mask].astype(np.float64)
        return SparseMatrix(
            rows,
            new_indices[self.columns[entry_mask]],
            values,
            (self.shape[0], int(column_mask.sum())),
        )

    def _sums(
        self,
        vector: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        size: int,
        power: int,
    ) -> np.ndarray:
        sums = np.zeros(size)
        for start in range(0, len(self.values), _ENTRY_BATCH_SIZE):
            batch = slice(start, start + _ENTRY_BATCH_SIZE)
            sums += np.bincount(
                targets[batch],
                vector[sources[batch]] * self.values[batch] ** power,
                size,
            )
        return sums


def lasso_pseudo_gradient(
    params: np.ndarray, gradient: np.ndarray, lasso: np.ndarray | float
) -> np.ndarray:
    """Return the pseudo-gradient of a loss with this ``gradient`` plus ``lasso * abs(params)``, zero at the minimum."""
    return gradient + np.where(
        params == 0, -np.clip(gradient, -lasso, lasso), lasso * np.sign(params)
    )


def _lbfgs_direction(
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Multiply ``gradient`` by the L-BFGS inverse Hessian approximation, using the two-loop recursion.

    ``history`` holds ``(s, y)`` pairs: the parameter and gradient differences of earlier steps.
    """
    direction, alphas = gradient.copy(), []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    direction /= hessian_diag
    if history:
        s, y = history[-1]
        direction *= s @ y / (y @ (y / hessian_diag))
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    lasso: np.ndarray,
    hessian_diag: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``loss + lasso @ abs(params)`` with orthant-wise L-BFGS, starting from ``params``.

    Stops when every pseudo-gradient component is within ``tolerance`` or no step reduces the objective.
    ``loss`` returns its value and gradient, and ``hessian_diag`` estimates the diagonal of its Hessian. A penalised
    coordinate is clipped to zero before it can change sign.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = loss(params)
    while (
        np.abs(pseudo_gradient := lasso_pseudo_gradient(params, gradient, lasso)).max()
        > tolerance
    ):
        signs = np.sign(np.where(params == 0, -pseudo_gradient, params))
        active_history = [(s * (signs != 0), y * (signs != 0)) for s, y in history]
        direction = _lbfgs_direction(
            pseudo_gradient,
            hessian_diag,
            [(s, y) for s, y in active_history if s @ y > 0],
        )
        for step_size in 0.5 ** np.arange(50):
            trial = params - step_size * direction
            trial[(lasso > 0) & (trial * signs <= 0)] = 0
            trial_value, trial_gradient = loss(trial)
            decrease = value - trial_value + lasso @ (np.abs(params) - np.abs(trial))
            if decrease > max(1e-4 * pseudo_gradient @ (params - trial), 0):
                history.append((trial - params, trial_gradient - gradient))
                params = trial
                value = trial_value
                gradient = trial_gradient
                break
        else:
            if not history:
                break
            history.clear()
    return params

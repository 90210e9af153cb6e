"""Newton's method for fitting multiple regularized models with shared passes over the data.

Data scans dominate the cost on large tables. Newton's method needs fewer than ten passes where gradient methods
need hundreds, and each pass is shared by all models that have not yet converged. Spark aggregates the
derivatives, and each solver only chooses the next point at which to evaluate them.
"""

from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple, TypeVar

import numpy as np

Key = TypeVar("Key", bound=Hashable)

MAX_PASSES = 100
# Convergence is quadratic, so after a step of this relative size the remaining error is about its square.
_STEP_TOLERANCE = 1e-6
# Relative differences in the objective below this are indistinguishable from floating-point summation error.
_OBJECTIVE_TOLERANCE = 1e-13
_DAMPING = 1e-10


class Derivatives(NamedTuple):
    """The unregularized loss, gradient and Hessian at a point."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def logistic_derivatives(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    coefficients: np.ndarray,
) -> Derivatives:
    """Compute the weighted log loss and its derivatives for a batch, using an overflow-safe formulation."""
    signs = 2.0 * labels - 1.0
    margins = signs * (design_matrix @ coefficients)
    odds = np.exp(-np.abs(margins))
    error_probs = np.where(margins > 0, odds, 1.0) / (1 + odds)
    scaled_design = design_matrix * (np.sqrt(weights * odds) / (1 + odds))[:, None]
    loss = weights @ (np.log1p(odds) + np.maximum(-margins, 0.0))
    return Derivatives(
        loss,
        -(weights * signs * error_probs) @ design_matrix,
        scaled_design.T @ scaled_design,
    )


class NewtonSolver:
    """Newton solver that minimizes loss + sum(l1 * |x|) + sum(l2 * x**2) / 2 for a single model."""

    def __init__(self, start: np.ndarray, l1: np.ndarray, l2: np.ndarray):
        self.l1, self.l2 = l1, l2
        self.best = self.trial = start
        self.objective = np.inf
        self.converged = False
        self.steps = 0

    def advance(self, derivatives: Derivatives) -> None:
        """Choose the next trial point, given the derivatives evaluated at ``trial``."""
        self.steps += 1
        objective = derivatives.loss + self._penalty(self.trial)
        if not objective <= self.objective * (1 + _OBJECTIVE_TOLERANCE):
            self.trial = (self.best + self.trial) / 2
            return
        self.best, self.objective = self.trial, objective
        gradient = derivatives.gradient + self.l2 * self.best
        hessian = derivatives.hessian + np.diag(self.l2)
        self.trial = _minimize_quadratic(self.best, gradient, hessian, self.l1)

        step = self.trial - self.best
        predicted_loss = derivatives.loss + step @ (
            derivatives.gradient + derivatives.hessian @ step / 2
        )
        predicted_objective = predicted_loss + self._penalty(self.trial)
        is_small_step = np.abs(step).max() <= _STEP_TOLERANCE * np.abs(self.trial).max()
        if (
            is_small_step
            or objective - predicted_objective <= _OBJECTIVE_TOLERANCE * objective
        ):
            self.best, self.objective, self.converged = (
                self.trial,
                predicted_objective,
                True,
            )

    def _penalty(self, coefficients: np.ndarray) -> float:
        return self.l1 @ np.abs(coefficients) + self.l2 @ coefficients**2 / 2


def minimize(
    solvers: Mapping[Key, NewtonSolver],
    compute_derivatives: Callable[[dict[Key, np.ndarray]], Mapping[Key, Derivatives]],
    max_passes: int = MAX_PASSES,
) -> None:
    """Run all solvers until convergence or ``max_passes``. Each ``compute_derivatives`` call scans the data once."""
    for _ in range(max_passes):
        trial_points = {
            key: solver.trial for key, solver in solvers.items() if not solver.converged
        }
        if not trial_points:
            return
        for key, derivatives in compute_derivatives(trial_points).items():
            solvers[key].advance(derivatives)


def _minimize_quadratic(
    x0: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimize the quadratic approximation at ``x0`` plus sum(l1 * |x|).

    Uses an active-set method: guess the non-zero coordinates and their signs, solve for those, and update the
    active set one coordinate at a time. Unlike coordinate descent, it is not slowed down by nearly collinear
    features. Without an L1 penalty it reduces to a single linear solve.
    """
    n_params = len(x0)
    hessian = hessian + np.diag(_DAMPING * np.maximum(hessian.diagonal(), _DAMPING))
    x, signs = x0.copy(), np.sign(x0)
    active = (x0 != 0) | (l1 == 0)
    for _ in range(20 * n_params):
        model_gradient = gradient + hessian @ (x - x0) + l1 * signs
        step = np.zeros(n_params)
        step[active] = -np.linalg.solve(
            hessian[np.ix_(active, active)], model_gradient[active]
        )
        sign_flips = np.flatnonzero((l1 > 0) & (signs * (x + step) < 0))
        if sign_flips.size:
            leaving_idx = sign_flips[np.argmin(-x[sign_flips] / step[sign_flips])]
            x -= step * (x[leaving_idx] / step[leaving_idx])
            x[leaving_idx], signs[leaving_idx], active[leaving_idx] = 0.0, 0.0, False
            continue
        x += step
        model_gradient = gradient + hessian @ (x - x0)
        kkt_violations = np.where(
            active, 0.0, np.abs(model_gradient) - l1 * (1 + _DAMPING)
        )
        entering_idx = kkt_violations.argmax()
        if kkt_violations[entering_idx] <= 0:
            break
        signs[entering_idx], active[entering_idx] = (
            -np.sign(model_gradient[entering_idx]),
            True,
        )
    return x

"""Quasi-Newton optimizers with an ask-and-tell interface, so many runs can share each scan.

Each run is a generator that yields a point and receives its loss and gradient. It uses L-BFGS
(Nocedal and Wright, 2006), or OWL-QN (Andrew and Gao, 2007) with an L1 penalty. Step sizes and
stopping criteria follow MLlib, so an iteration limit has the same meaning in both.
"""

from collections import deque
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_CORRECTIONS = 10
_RECENT_VALUES = 20
_DECREASE, _CURVATURE = 1e-4, 0.9
_MAX_LINE_SEARCH_TRIALS = 20
_MIN_STEP = 1e-10


class _Point(NamedTuple):
    """``smooth`` and ``gradient`` exclude the L1 penalty; ``value`` and ``slope`` include it."""

    x: np.ndarray
    smooth: float
    gradient: np.ndarray
    value: float
    slope: np.ndarray


class _LineSearchTrial(NamedTuple):
    step: float
    value: float
    slope: float


@dataclass(frozen=True)
class QuasiNewtonOptimizer:
    """Minimizes a loss plus ``sum(l1 * |x| + l2 * x^2 / 2)``."""

    l1: np.ndarray
    l2: np.ndarray
    max_iter: int
    tolerance: float

    def run(self, x0: np.ndarray) -> Generator:
        """Yield points to evaluate, then return the path: ``x0`` followed by each iterate."""
        current = yield from self._evaluate(x0)
        path, failures = [x0], 0
        corrections = deque(maxlen=_CORRECTIONS)
        recent_values = deque([np.inf], _RECENT_VALUES)
        line_search = self._orthant_search if self.l1.any() else self._wolfe_search
        while (
            len(path) <= self.max_iter
            and failures < 2
            and not self._converged(current, recent_values)
        ):
            candidate = yield from line_search(
                current, _lbfgs_direction(current.slope, corrections), current.x is x0
            )
            if candidate is None:
                failures += 1
                corrections.clear()
                continue
            delta_x = candidate.x - current.x
            delta_grad = candidate.gradient - current.gradient
            if delta_x @ delta_grad > 0:
                corrections.appendleft((delta_x, delta_grad))
            else:
                corrections.clear()
            current, failures = candidate, 0
            recent_values.append(current.value)
            path.append(current.x)
        return path

    def _converged(self, current: _Point, recent_values: Sequence[float]) -> bool:
        gradient_converged = np.linalg.norm(current.slope) <= max(self.tolerance, 1e-8)
        return (
            gradient_converged
            or abs(current.value - max(recent_values)) <= self.tolerance
        )

    def _evaluate(self, x: np.ndarray) -> Generator:
        loss, gradient = yield x
        smooth_loss = loss + self.l2 @ x**2 / 2
        gradient = gradient + self.l2 * x
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - self.l1, 0
        )
        pseudo_gradient = np.where(
            x == 0, subgradient_at_zero, gradient + np.sign(x) * self.l1
        )
        return _Point(
            x, smooth_loss, gradient, smooth_loss + self.l1 @ np.abs(x), pseudo_gradient
        )

    def _wolfe_search(
        self, current: _Point, direction: np.ndarray, is_first: bool
    ) -> Generator:
        """Return a point that satisfies the strong Wolfe conditions, or None on failure."""
        origin = low = _LineSearchTrial(0.0, current.value, current.slope @ direction)
        step = 1 / np.linalg.norm(direction) if is_first else 1.0
        high = None
        for _ in range(_MAX_LINE_SEARCH_TRIALS):
            candidate = yield from self._evaluate(current.x + step * direction)
            trial = _LineSearchTrial(step, candidate.value, candidate.slope @ direction)
            armijo_bound = origin.value + _DECREASE * step * origin.slope
            if trial.value > armijo_bound or trial.value >= low.value:
                high = trial
            elif abs(trial.slope) <= _CURVATURE * abs(origin.slope):
                return candidate
            else:
                overshot = trial.slope * (high.step - low.step if high else 1) >= 0
                low, high = trial, low if overshot else high
            step = _interpolate(*sorted([low, high])) if high else 1.5 * step
            if not step * np.linalg.norm(current.slope) >= _MIN_STEP:
                break
        return None

    def _orthant_search(
        self, current: _Point, direction: np.ndarray, is_first: bool
    ) -> Generator:
        """Return a point in the current orthant (no weight changes sign), or None on failure."""
        direction = np.where(direction * current.slope < 0, direction, 0)
        orthant = np.sign(np.where(current.x == 0, -current.slope, current.x))
        step, shrink_factor = (
            (0.5 / np.linalg.norm(current.gradient), 0.1) if is_first else (1.0, 0.5)
        )
        initial_slope = current.slope @ direction
        for trial in range(_MAX_LINE_SEARCH_TRIALS):
            x = current.x + step * direction
            candidate = yield from self._evaluate(np.where(np.sign(x) == orthant, x, 0))
            # As in MLlib, the first trial uses the pre-step objective without the L1 penalty.
            value = candidate.value if trial else current.smooth
            slope = candidate.slope @ direction
            if (
                value > current.value + _DECREASE * step * initial_slope
                or slope > -_CURVATURE * initial_slope
            ):
                step *= shrink_factor
            elif slope < _CURVATURE * initial_slope:
                step *= 2.1
            else:
                break
            if not _MIN_STEP <= step <= 1 / _MIN_STEP:
                return None
        return candidate


def run_optimizers(runs: dict, evaluate: Callable[[dict], dict]) -> dict:
    """Return each run's path, calling ``evaluate`` on the points of all active runs at once."""
    paths, evaluations = {}, dict.fromkeys(runs)
    while evaluations:
        points = {}
        for key, evaluation in evaluations.items():
            try:
                points[key] = runs[key].send(evaluation)
            except StopIteration as stop:
                paths[key] = stop.value
        evaluations = evaluate(points) if points else {}
    return paths


def _lbfgs_direction(gradient: np.ndarray, corrections: Sequence[tuple]) -> np.ndarray:
    """Compute the search direction by two-loop recursion over correction pairs, latest first."""
    direction, alphas = -gradient, []
    for delta_x, delta_grad in corrections:
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    if corrections:
        delta_x, delta_grad = corrections[0]
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(reversed(corrections), reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction


def _interpolate(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step that minimizes the cubic interpolant, clipped away from both endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = 1 - (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return left.step + width * np.clip(fraction, 0.1, 0.9)

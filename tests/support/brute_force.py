"""Single-machine reference implementations, written directly from the algorithm definitions."""

import hashlib
import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def hash_key(key, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def number(cell) -> float | None:
    """Convert a string or number to a float, or return None if null, invalid or non-finite."""
    if isinstance(cell, str):
        if not re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII
        ):
            return None
        cell = float(cell)
    return float(cell) if cell is not None and math.isfinite(cell) else None


@dataclass
class Sample:
    """Row-aligned arrays of keys, features and labels."""

    keys: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def of(
        cls, records: list[dict], key_col: str, feature_cols, label_col: str
    ) -> "Sample":
        """Build a sample from the records whose features and label are all finite numbers."""
        columns = [*feature_cols, label_col]
        rows = [
            (record[key_col], [number(record[name]) for name in columns])
            for record in records
        ]
        keys, values = zip(*(row for row in rows if None not in row[1]))
        return cls(np.array(keys), np.array(values)[:, :-1], np.array(values)[:, -1])

    def __getitem__(self, index) -> "Sample":
        return Sample(self.keys[index], self.x[index], self.y[index])

    @property
    def draws(self) -> np.ndarray:
        return np.array([hash_key(key) for key in self.keys])

    def split(self, train_fraction: float, seed: int = 42) -> tuple["Sample", "Sample"]:
        is_train = (
            np.array([hash_key(key, seed) for key in self.keys]) / 2**32
            < train_fraction
        )
        return self[is_train], self[~is_train]


def linear_predictor(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute the linear predictor. Throughout this module, the last weight is the intercept."""
    return x @ weights[:-1] + weights[-1]


def rmse(y: np.ndarray, predicted: np.ndarray) -> float:
    return math.sqrt(np.mean((y - predicted) ** 2))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def softmax(z: np.ndarray) -> np.ndarray:
    return np.exp(z - np.logaddexp.reduce(z, axis=1, keepdims=True))


def log_loss(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    z = linear_predictor(weights, x)
    return float(np.mean(np.logaddexp(0, z) - y * z))


def linear_objective(weights, x, y, reg: float, mix: float) -> float:
    u = x.std(axis=0) * weights[:-1]
    penalty = mix * np.abs(u).sum() + (1 - mix) * (u @ u) / (2 * y.std())
    return rmse(y, linear_predictor(weights, x)) ** 2 / 2 + reg * penalty


def logistic_objective(weights, x, y, reg: float, mix: float) -> float:
    u = x.std(axis=0, ddof=1) * weights[:-1]
    return log_loss(weights, x, y) + reg * (
        mix * np.abs(u).sum() + (1 - mix) * (u @ u) / 2
    )


def fit_linear(x, y, reg: float = 0.0, mix: float = 0.0) -> np.ndarray:
    return _proximal_gradient_descent(
        x, y, lambda z: z, x.std(axis=0), reg * mix, reg * (1 - mix) / y.std()
    )


def fit_logistic(
    x, y, reg: float = 0.0, mix: float = 0.0, standardized: bool = True
) -> np.ndarray:
    """Fit a logistic regression, which is multinomial if ``y`` has one column per class."""
    scale = x.std(axis=0, ddof=1)
    l2 = reg * (1 - mix) / (1 if standardized else np.where(scale, scale, 1) ** 2)
    return _proximal_gradient_descent(
        x, y, sigmoid if y.ndim == 1 else softmax, scale, reg * mix, l2
    )


def _proximal_gradient_descent(x, y, inverse_link, scale, l1, l2) -> np.ndarray:
    """Run accelerated proximal gradient descent on standardized features until convergence."""
    scale, centre = np.where(scale, scale, 1), x.mean(axis=0)
    design = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    target = y.reshape(len(y), -1)
    l1, l2 = (
        np.append(np.broadcast_to(penalty, len(scale)), 0)[:, None]
        for penalty in (l1, l2)
    )
    step = 1 / (np.linalg.norm(design, 2) ** 2 / len(x) + l2)

    u = lookahead = np.zeros((design.shape[1], target.shape[1]))
    momentum_steps = 0
    for _ in range(100_000):
        u_next = lookahead - step * (
            design.T @ (inverse_link(design @ lookahead) - target) / len(x)
            + l2 * lookahead
        )
        u_next = np.sign(u_next) * np.maximum(np.abs(u_next) - step * l1, 0)
        if np.abs(u_next - lookahead).max() < 1e-11:
            weights = u_next[:-1] / scale[:, None]
            return np.vstack([weights, u_next[-1] - centre @ weights]).reshape(
                -1, *y.shape[1:]
            )
        momentum_steps = (
            0 if np.vdot(lookahead - u_next, u_next - u) > 0 else momentum_steps + 1
        )
        u, lookahead = u_next, u_next + momentum_steps / (momentum_steps + 3) * (
            u_next - u
        )
    raise AssertionError("the brute-force fit did not converge")


INVERSE_LINKS = {
    "identity": lambda z: z,
    "log": np.exp,
    "inverse": lambda z: 1 / z,
    "sqrt": np.square,
    "logit": sigmoid,
    "probit": np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2),
    "cloglog": lambda z: -np.expm1(-np.exp(z)),
}
_INITIAL_INTERCEPT_LINKS = {
    "identity": lambda m: m,
    "log": np.log,
    "inverse": lambda m: 1 / m,
    "sqrt": np.sqrt,
}


def fit_glm(x, y, variance, link: str, reg: float = 0.0) -> np.ndarray:
    """Fit a GLM by damped Fisher scoring, starting from the intercept-only model.

    The L2 penalty strength is ``reg`` times the total count, ``y.sum()``.
    """
    design = np.column_stack([x, np.ones(len(x))])
    inverse_link = INVERSE_LINKS[link]
    ridge = np.append(np.full(x.shape[1], reg * y.sum()), 0)
    weights = np.zeros(design.shape[1])
    weights[-1] = (
        _INITIAL_INTERCEPT_LINKS[link](y.mean())
        if link in _INITIAL_INTERCEPT_LINKS
        else -1
    )
    for _ in range(150):
        z = design @ weights
        mean = inverse_link(z)
        derivative = (inverse_link(z + 1e-6) - inverse_link(z - 1e-6)) / 2e-6
        score = design.T @ ((y - mean) * derivative / variance(mean)) - ridge * weights
        information = (design.T * derivative**2 / variance(mean)) @ design + np.diag(
            ridge
        )
        weights = weights + np.linalg.solve(information, score) / 2
    return weights


def minimize(x, loss, initial_intercept: float, ridge: float = 0.0) -> np.ndarray:
    """Minimize the penalized loss using Newton's method with step halving.

    ``loss`` returns the per-row loss and its first and second derivatives.
    """
    design, ridge = np.column_stack([x, np.ones(len(x))]), np.append(
        np.full(x.shape[1], ridge), 0
    )
    weights = np.append(np.zeros(x.shape[1]), initial_intercept)

    def objective(candidate: np.ndarray) -> float:
        with np.errstate(all="ignore"):
            return np.nan_to_num(
                loss(design @ candidate)[0].sum() + ridge @ candidate**2 / 2, nan=np.inf
            )

    for _ in range(100):
        _, gradient, curvature = loss(design @ weights)
        hessian = design.T * curvature @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ gradient + ridge * weights)
        weights = min(
            (weights - step / 2**halvings for halvings in range(30)), key=objective
        )
    return weights


def one_hot_encode(values: list, categories: list) -> np.ndarray:
    """Encode values with one indicator column per entry in ``categories``."""
    return np.array(
        [[value == level for level in categories] for value in values], dtype=float
    )


def tokens(text: str | None) -> list[str]:
    if not text:
        return [""]
    parts = re.split(r"[ \t\n\v\f\r]", text.lower())
    while parts and not parts[-1]:
        parts.pop()
    return parts


def slot(token: str, width: int = 262_144) -> int:
    """Return a token's feature index: its signed 32-bit MurmurHash3 (seed 42) modulo ``width``."""

    def rotate_left(value: int, bits: int) -> int:
        value &= 0xFFFFFFFF
        return (value << bits | value >> (32 - bits)) & 0xFFFFFFFF

    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15) * 0x1B873593
            & 0xFFFFFFFF
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & 0xFFFFFFFF
    return (state - (state >> 31 << 32)) % width

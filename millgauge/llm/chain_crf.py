"""A binary linear-chain conditional random field (CRF), vectorized across chains.

The score of a label sequence is the sum of the ``emissions`` at positions labelled 1, plus
``coupling`` for each adjacent pair with equal labels. Messages are log-odds of label 1.
"""

from collections.abc import Callable

import numpy as np

from millgauge.llm.ragged import spread

_HISTORY, _MAX_STEPS, _TOLERANCE = 20, 100, 1e-4


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _forward(emissions: np.ndarray, coupling: float, lengths: np.ndarray) -> np.ndarray:
    """Compute the forward message into each position from the earlier positions in its chain.

    This is a prefix product of 2x2 matrices, computed by recursive doubling, so a chain of a
    million items takes twenty vectorized steps. Each chain starts with an all-ones matrix, which
    makes it independent of the previous chain.
    """
    positions = spread(0, lengths)
    p_one = np.roll(_sigmoid(emissions), 1)
    p_same = _sigmoid(coupling)
    matrices = np.stack(
        [
            (1 - p_one) * p_same,
            (1 - p_one) * (1 - p_same),
            p_one * (1 - p_same),
            p_one * p_same,
        ]
    )
    matrices[:, positions == 0] = 1
    stride, active = 1, np.flatnonzero(positions)
    while len(active):
        (a, b, c, d), (e, f, g, h) = matrices.take(active - stride, 1), matrices.take(
            active, 1
        )
        product = np.stack([a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h])
        matrices[:, active] = product / product.sum(axis=0)
        stride *= 2
        active = active[positions[active] >= stride]
    return np.log(matrices[1] / matrices[0])


def _backward(
    emissions: np.ndarray, coupling: float, lengths: np.ndarray
) -> np.ndarray:
    return _forward(emissions[::-1], coupling, lengths[::-1])[::-1]


def marginals(
    emissions: np.ndarray, coupling: float, lengths: np.ndarray
) -> np.ndarray:
    """Return P(label = 1) at each position of concatenated chains with the given ``lengths``."""
    forward = _forward(emissions, coupling, lengths)
    backward = _backward(emissions, coupling, lengths)
    return _sigmoid(forward + emissions + backward)


def log_likelihood(
    emissions: np.ndarray, coupling: float, lengths: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Return the log-likelihood of ``labels`` and its gradients w.r.t. emissions and coupling."""
    forward = _forward(emissions, coupling, lengths)
    prefix_logits = forward + emissions
    suffix_logits = emissions + _backward(emissions, coupling, lengths)
    pair_ends = np.flatnonzero(spread(0, lengths))
    n_equal = np.sum(labels[pair_ends] == labels[pair_ends - 1])
    log_partition = (
        np.sum(np.logaddexp(0, prefix_logits) - np.logaddexp(0, forward))
        + len(pair_ends) * np.logaddexp(0, coupling)
        + len(lengths) * np.log(2)
    )
    left = prefix_logits[pair_ends - 1]
    right = suffix_logits[pair_ends]
    p_equal = _sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    log_prob = emissions @ labels + coupling * n_equal - log_partition
    return log_prob, labels - _sigmoid(forward + suffix_logits), n_equal - p_equal.sum()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Use L-BFGS to minimize a strictly convex ``objective`` that returns (value, gradient)."""
    (value, gradient), history = objective(x), []
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        for delta_x, delta_grad in history[-1:]:
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step = step + delta_x * (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            )
        if -gradient @ step < _TOLERANCE * max(value, 1):
            break
        step /= max(np.linalg.norm(step), 1)
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        history = [*history[1 - _HISTORY :], (step, trial[1] - gradient)]
        x, (value, gradient) = x + step, trial
    return x

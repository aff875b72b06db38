"""A small bidirectional gated recurrent network over bytes, in NumPy.

Reads windows of bytes in both directions and gives every position a
probability for each class.  Trained by backpropagation through time.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
#: Byte that fills windows up; it has no label and no part in any mean.
PAD = 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(classes: int, hidden: int = HIDDEN, seed: int = 0) -> dict[str, np.ndarray]:
    """Random weights: per direction the input table by byte and the recurrent matrix, then the output layer."""
    rng = np.random.default_rng(seed)
    scale = {"table": ((2, 256, 3 * hidden), 0.3), "recur": ((2, hidden, 3 * hidden), hidden**-0.5)}
    scale |= {"out": ((2 * hidden, classes), hidden**-0.5), "bias": ((classes,), 0.0)}
    return {name: (rng.standard_normal(shape) * by).astype(np.float32) for name, (shape, by) in scale.items()}


def _states(table: np.ndarray, recur: np.ndarray, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states of one direction: time, unit, window; ``steps`` holds the bytes by time, then window."""
    hidden = recur.shape[0]
    gate, table = 2 * hidden, np.ascontiguousarray(table.T)
    to_gates, to_new = np.ascontiguousarray(recur[:, :gate].T), np.ascontiguousarray(recur[:, gate:].T)
    state = np.zeros((hidden, steps.shape[1]), dtype=np.float32)
    out = np.empty((len(steps), *state.shape), dtype=np.float32)
    for t, codes in enumerate(steps):
        given = np.take(table, codes, axis=1, mode="clip")
        gates = _sigmoid(to_gates @ state + given[:gate])
        update, reset = gates[:hidden], gates[hidden:]
        new = np.tanh(to_new @ (reset * state) + given[gate:])
        if trace is not None:
            trace.append((state, update, reset, new))
        state = state + update * (new - state)
        out[t] = state
    return out


def _probabilities(p: dict[str, np.ndarray], ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    hidden = ahead.shape[1]
    scores = p["out"][:hidden].T @ ahead + p["out"][hidden:].T @ back + p["bias"][:, None]
    np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
    return scores / scores.sum(axis=1, keepdims=True)


def label_positions(p: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Class probabilities of every byte: time, class, window."""
    steps = np.ascontiguousarray(windows.T)
    ahead, back = (_states(p["table"][d], p["recur"][d], steps[:: 1 - 2 * d]) for d in (0, 1))
    return _probabilities(p, ahead, back[::-1])


def _gradients(p: dict[str, np.ndarray], windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all positions that aren't padding."""
    steps = np.ascontiguousarray(windows.T)
    traces: tuple[list, list] = ([], [])
    ahead, back = (_states(p["table"][d], p["recur"][d], steps[:: 1 - 2 * d], traces[d]) for d in (0, 1))
    error = _probabilities(p, ahead, back[::-1])
    error[:, labels, np.arange(len(labels))] -= 1
    error *= (steps != PAD)[:, None, :] / np.float32(max(1, np.count_nonzero(steps)))
    both = np.concatenate([ahead, back[::-1]], axis=1)
    grads = {name: np.zeros_like(value) for name, value in p.items()}
    grads["out"], grads["bias"] = np.tensordot(both, error, axes=([0, 2], [0, 2])), error.sum(axis=(0, 2))
    into, hidden = p["out"] @ error, ahead.shape[1]
    gate = 2 * hidden
    for d, trace in enumerate(traces):
        recur, codes = p["recur"][d], steps[:: 1 - 2 * d]
        given = into[:: 1 - 2 * d, d * hidden : (d + 1) * hidden]
        carried = np.zeros((hidden, steps.shape[1]), dtype=np.float32)
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, new = trace[t]
            carried = carried + given[t]
            to_new = carried * update * (1 - new**2)
            to_mixed = recur[:, gate:] @ to_new
            to_gates = np.concatenate([carried * (new - state) * update * (1 - update), to_mixed * state * reset * (1 - reset)])
            grads["recur"][d, :, gate:] += (reset * state) @ to_new.T
            grads["recur"][d, :, :gate] += state @ to_gates.T
            np.add.at(grads["table"][d], codes[t], np.concatenate([to_gates, to_new]).T)
            carried = carried * (1 - update) + to_mixed * reset + recur[:, :gate] @ to_gates
    return grads


def train(
    windows: np.ndarray, labels: np.ndarray, classes: int, steps: int = 250, batch: int = 96, rate: float = 0.02, seed: int = 0
) -> dict[str, np.ndarray]:
    """Fit the network with Adam on random batches of labelled windows."""
    p = new_parameters(classes, seed=seed)
    rng = np.random.default_rng(seed)
    mean, spread = ({name: np.zeros_like(v) for name, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(len(windows), size=min(batch, len(windows)))
        for name, grad in _gradients(p, windows[pick], labels[pick]).items():
            np.clip(grad, -1, 1, out=grad)
            mean[name] += 0.1 * (grad - mean[name])
            spread[name] += 0.01 * (grad**2 - spread[name])
            by = rate * (1 - 0.9 * step / steps)
            p[name] -= by * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
    return p

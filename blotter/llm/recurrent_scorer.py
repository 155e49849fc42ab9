"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Windows of words enter as arrays of shape (steps, windows, inputs); one logit per window
comes out.  Both directions run as one stack: direction 1 reads each window backwards.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(inputs: int, units: int, seed: int = 0) -> Weights:
    draw = np.random.default_rng(seed)

    def normal(*shape: int) -> np.ndarray:
        return (draw.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)

    return {"input": normal(2, inputs, 3 * units), "bias": np.zeros((2, 1, 3 * units), np.float32),
            "state": normal(2, units, 3 * units), "attention": normal(2 * units),
            "output": normal(2 * units), "shift": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def forward(w: Weights, x: np.ndarray, filled: np.ndarray, keep: bool = False):
    """Logits of the windows; with ``keep`` also what ``gradients`` needs.

    ``filled`` (steps, windows) is false where a short text leaves a window empty.
    """
    steps, windows, _ = x.shape
    units = w["state"].shape[1]
    state = np.zeros((2, windows, units), np.float32)
    states, kept = np.empty((steps, 2, windows, units), np.float32), []
    for t in range(steps):
        now = np.stack([x[t], x[steps - 1 - t]]) @ w["input"] + w["bias"]
        before = state @ w["state"]
        gates = _sigmoid(now[..., :2 * units] + before[..., :2 * units])
        stay, reset = gates[..., :units], gates[..., units:]
        fresh = np.tanh(now[..., 2 * units:] + reset * before[..., 2 * units:])
        if keep:
            kept.append((state, before[..., 2 * units:], stay, reset, fresh))
        state = fresh + stay * (state - fresh)
        states[t] = state
    seen = np.concatenate([states[:, 0], states[::-1, 1]], -1)
    attention = np.where(filled, seen @ w["attention"], -1e9)
    attention = np.exp(attention - attention.max(0))
    attention /= attention.sum(0)
    pooled = np.einsum("tb,tbu->bu", attention, seen)
    logits = pooled @ w["output"] + w["shift"]
    return (logits, (seen, attention, pooled, kept)) if keep else logits


def gradients(w: Weights, x: np.ndarray, kept_all, slope: np.ndarray) -> Weights:
    """Gradients of the loss, given its slope at each window's logit."""
    seen, attention, pooled, kept = kept_all
    steps, units = len(x), w["state"].shape[1]
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["output"], g["shift"] = slope @ pooled, slope.sum(keepdims=True)
    to_pooled = slope[:, None] * w["output"]
    to_score = attention * (np.einsum("bu,tbu->tb", to_pooled, seen) - (to_pooled * pooled).sum(-1))
    g["attention"] = np.einsum("tb,tbu->u", to_score, seen)
    to_seen = attention[..., None] * to_pooled + to_score[..., None] * w["attention"]
    carried = np.zeros_like(kept[0][0])
    for t in reversed(range(steps)):
        state, candidate, stay, reset, fresh = kept[t]
        carried = carried + np.stack([to_seen[t, :, :units], to_seen[steps - 1 - t, :, units:]])
        to_fresh = carried * (1 - stay) * (1 - fresh ** 2)
        to_stay = carried * (state - fresh) * stay * (1 - stay)
        to_reset = to_fresh * candidate * reset * (1 - reset)
        to_now = np.concatenate([to_stay, to_reset, to_fresh], -1)
        to_before = np.concatenate([to_stay, to_reset, to_fresh * reset], -1)
        g["input"] += np.stack([x[t], x[steps - 1 - t]]).transpose(0, 2, 1) @ to_now
        g["bias"] += to_now.sum(1, keepdims=True)
        g["state"] += state.transpose(0, 2, 1) @ to_before
        carried = carried * stay + to_before @ w["state"].transpose(0, 2, 1)
    return g


def train(w: Weights, x: np.ndarray, filled: np.ndarray, labels: np.ndarray, rate: float = 0.01,
          rounds: int = 4, batch: int = 128, seed: int = 0) -> None:
    """Fit the weights in place to windows with labels 0 and 1 (Adam, logistic loss)."""
    draw = np.random.default_rng(seed)
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        order = draw.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            logits, kept = forward(w, x[:, rows], filled[:, rows], keep=True)
            g = gradients(w, x[:, rows], kept, ((_sigmoid(logits) - labels[rows]) / len(rows)).astype(np.float32))
            step += 1
            for k in w:
                mean[k] += 0.1 * (g[k] - mean[k])
                spread[k] += 0.01 * (g[k] ** 2 - spread[k])
                w[k] -= rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-6)

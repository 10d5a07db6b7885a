"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are windows of rows of a feature table: the sequences hold row numbers, so the
input projections are computed once per distinct row. The last row of the table stands
for padding and leaves the state as it is.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
# Pre-activation that keeps a padded step's update gate, or its attention, at zero.
OFF = np.float32(-40)

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_params(inputs: int, rng: np.random.Generator, hidden: int = HIDDEN) -> Params:
    """Small random weights: per direction input, state and bias of update, reset and candidate."""
    p = {"attend": np.zeros(2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
    for way in ("ahead", "back"):
        p[f"{way}_in"] = rng.normal(0, 0.5, (inputs, 3 * hidden))
        p[f"{way}_state"] = rng.normal(0, 0.3, (hidden, 3 * hidden))
        p[f"{way}_bias"] = np.zeros(3 * hidden)
    return {k: v.astype(np.float32) for k, v in p.items()}


def _projected(table: np.ndarray, p: Params, way: str) -> np.ndarray:
    """Input projections of all rows, and one more row for padding."""
    gates = np.empty((len(table) + 1, p[f"{way}_bias"].size), dtype=table.dtype)
    gates[:-1] = table @ p[f"{way}_in"] + p[f"{way}_bias"]
    gates[-1] = OFF
    return gates


def _states(gates: np.ndarray, steps: np.ndarray, state: np.ndarray, keep: list | None) -> np.ndarray:
    """The state after each step; ``steps`` is (time, window). ``keep`` collects what learning needs."""
    hidden = len(state)
    h = np.zeros((steps.shape[1], hidden), dtype=gates.dtype)
    out = np.empty((*steps.shape, hidden), dtype=gates.dtype)
    for t, rows in enumerate(steps):
        g, u = gates[rows], h @ state
        zr = _sigmoid(g[:, : 2 * hidden] + u[:, : 2 * hidden])
        z, r = zr[:, :hidden], zr[:, hidden:]
        n = np.tanh(g[:, 2 * hidden :] + r * u[:, 2 * hidden :])
        if keep is not None:
            keep.append((h, z, r, n, u[:, 2 * hidden :]))
        h = h + z * (n - h)
        out[t] = h
    return out


def forward(table: np.ndarray, windows: np.ndarray, p: Params, keep: dict | None = None) -> np.ndarray:
    """The logit of each window; ``windows`` (window, time) holds rows of ``table``, or ``len(table)`` as padding."""
    steps = windows.T
    kept: dict[str, list] = {"ahead": [], "back": []}
    ahead = _states(_projected(table, p, "ahead"), steps, p["ahead_state"], kept["ahead"] if keep is not None else None)
    back = _states(_projected(table, p, "back"), steps[::-1], p["back_state"], kept["back"] if keep is not None else None)[::-1]
    states = np.concatenate([ahead, back], axis=2)
    scores = states @ p["attend"] + np.where(steps == len(table), OFF, np.float32(0))
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weights, states)
    if keep is not None:
        keep.update(kept, states=states, weights=weights, pooled=pooled)
    return pooled @ p["out"] + p["bias"][0]


def gradients(table: np.ndarray, windows: np.ndarray, labels: np.ndarray, p: Params, sample_weight: np.ndarray) -> tuple[float, Params]:
    """Weighted logistic loss and its gradient by back-propagation through time."""
    keep: dict = {}
    logits = forward(table, windows, p, keep)
    loss = float(np.mean(sample_weight * (np.logaddexp(0, logits) - labels * logits)))
    d = (sample_weight * (_sigmoid(logits) - labels) / len(labels)).astype(table.dtype)
    states, weights, pooled = keep["states"], keep["weights"], keep["pooled"]
    grad = {"out": pooled.T @ d, "bias": np.array([d.sum()])}
    d_pooled = d[:, None] * p["out"]
    d_scores = weights * (np.einsum("tbh,bh->tb", states, d_pooled) - np.einsum("bh,bh->b", pooled, d_pooled))
    grad["attend"] = np.einsum("tb,tbh->h", d_scores, states)
    d_states = weights[:, :, None] * d_pooled + d_scores[:, :, None] * p["attend"]
    hidden, steps = len(p["ahead_state"]), windows.T
    padded = np.vstack([table, np.zeros((1, table.shape[1]), table.dtype)])
    for way, part, order in (("ahead", d_states[:, :, :hidden], steps), ("back", d_states[::-1, :, hidden:], steps[::-1])):
        state = p[f"{way}_state"]
        g_in, g_state, g_bias = (np.zeros_like(p[f"{way}_{k}"]) for k in ("in", "state", "bias"))
        dh = np.zeros_like(part[0])
        for t in range(len(order) - 1, -1, -1):
            h, z, r, n, un = keep[way][t]
            dh = dh + part[t]
            dn = dh * z * (1 - n * n)
            dg = np.concatenate([dh * (n - h) * z * (1 - z), dn * un * r * (1 - r), dn], axis=1)
            dg[order[t] == len(table)] = 0
            du = np.concatenate([dg[:, : 2 * hidden], dn * r], axis=1)
            g_in += padded[order[t]].T @ dg
            g_bias += dg.sum(axis=0)
            g_state += h.T @ du
            dh = dh * (1 - z) + du @ state.T
        grad |= {f"{way}_in": g_in, f"{way}_state": g_state, f"{way}_bias": g_bias}
    return loss, grad


def fit(table: np.ndarray, windows: np.ndarray, labels: np.ndarray, p: Params, rng: np.random.Generator, steps: int, rate: float = 0.02, batch: int = 128) -> Params:
    """Train with ``steps`` steps of Adam; a rare class weighs more, by the root of its rarity."""
    share = np.clip(labels.mean(), 0.01, 0.99)
    weight = np.where(labels == 1, np.sqrt(0.5 / share), np.sqrt(0.5 / (1 - share))).astype(np.float32)
    mean, square = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(labels), batch)
        # Only the table rows that the batch reads, so that a step costs the same for any vocabulary.
        used = np.unique(windows[rows])
        used = used[used < len(table)]
        _, grad = gradients(table[used], np.searchsorted(used, windows[rows]), labels[rows], p, weight[rows])
        for k, g in grad.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            change = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
            p[k] = (p[k] - change).astype(np.float32)
    return p

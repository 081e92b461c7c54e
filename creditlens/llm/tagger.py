"""Character tagger: a bidirectional LSTM whose scores feed a linear-chain CRF, in NumPy.

All functions work on a batch of windows of equal length at once. Parameters are
plain arrays in a dict, so that a trained tagger can be sent to tasks.
"""

from __future__ import annotations

import numpy as np

PADDING, OTHER_LETTER, OTHER = 128, 129, 130  # after the ASCII characters
SYMBOLS = 131


def symbols(text: str, length: int) -> np.ndarray:
    """The text's characters as symbols, filled up to ``length``."""
    codes = np.full(length, PADDING, dtype=np.int16)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes[: len(points)] = np.where(points < 128, points, OTHER)
    for i in np.flatnonzero(points >= 128):
        if text[i].isalpha():
            codes[i] = OTHER_LETTER
    return codes


def new_parameters(tags: int, embedding: int, hidden: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"embed": (SYMBOLS, embedding), "out": (2 * hidden, tags), "move": (tags, tags)}
    shapes |= {f"{d}_w": (embedding + hidden, 4 * hidden) for d in ("left", "right")}
    p = {k: rng.normal(0, shape[0] ** -0.5 if k != "embed" else 0.5, shape) for k, shape in shapes.items()}
    return p | {"out_b": np.zeros(tags), "left_b": np.zeros(4 * hidden), "right_b": np.zeros(4 * hidden)}


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(w, b, inputs, learning):
    """Hidden states (time, batch, hidden) and, when ``learning``, what the way back needs."""
    steps, batch, _ = inputs.shape
    hidden = len(b) // 4
    h = c = np.zeros((batch, hidden), dtype=w.dtype)
    out, kept = np.empty((steps, batch, hidden), dtype=w.dtype), []
    for t in range(steps):
        x = np.concatenate([inputs[t], h], axis=1)
        z = x @ w + b
        gates, new = _sigmoid(z[:, : 3 * hidden]), np.tanh(z[:, 3 * hidden :])
        i, f, o = np.split(gates, 3, axis=1)
        if learning:
            kept.append((x, i, f, o, new, c))
        c = f * c + i * new
        h = o * np.tanh(c)
        out[t] = h
    return out, kept


def _lstm_back(w, kept, grad, width):
    """Gradients of weights, bias and inputs from those of the hidden states."""
    dw, db = np.zeros_like(w), np.zeros(w.shape[1], dtype=w.dtype)
    dx = np.empty((len(kept), grad.shape[1], width), dtype=w.dtype)
    dh = dc = 0.0
    for t in range(len(kept) - 1, -1, -1):
        x, i, f, o, new, before = kept[t]
        tanh_c = np.tanh(f * before + i * new)
        dh = grad[t] + dh
        dc = dc + dh * o * (1 - tanh_c**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - new**2)], axis=1)
        dw += x.T @ dz
        db += dz.sum(axis=0)
        back = dz @ w.T
        dx[t], dh, dc = back[:, :width], back[:, width:], dc * f
    return dw, db, dx


def _scores(p, codes, learning=False):
    inputs = p["embed"][codes.T]
    left, kept_left = _lstm(p["left_w"], p["left_b"], inputs, learning)
    right, kept_right = _lstm(p["right_w"], p["right_b"], inputs[::-1], learning)
    both = np.concatenate([left, right[::-1]], axis=2)
    return both @ p["out"] + p["out_b"], (both, kept_left, kept_right)


def _log_sum(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def loss_gradients(p, codes, tags):
    """Mean negative log-likelihood of ``tags`` a window, and its gradients."""
    scores, (both, kept_left, kept_right) = _scores(p, codes, learning=True)
    steps, batch, n = scores.shape
    tags, rows, move = tags.T, np.arange(batch), p["move"]
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + move, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    told = scores[np.arange(steps)[:, None], rows, tags].sum(axis=0) + move[tags[:-1], tags[1:]].sum(axis=0)
    d_scores = np.exp(ahead + behind - total[:, None])
    d_scores[np.arange(steps)[:, None], rows, tags] -= 1
    pairs = np.exp(ahead[:-1, :, :, None] + move + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
    d_move = pairs.sum(axis=(0, 1))
    np.subtract.at(d_move, (tags[:-1], tags[1:]), 1)
    d_scores /= batch
    hidden, width = both.shape[2] // 2, p["embed"].shape[1]
    d_both = d_scores @ p["out"].T
    g = {"move": d_move / batch, "out": np.einsum("tbh,tbk->hk", both, d_scores), "out_b": d_scores.sum(axis=(0, 1))}
    g["left_w"], g["left_b"], d_left = _lstm_back(p["left_w"], kept_left, d_both[:, :, :hidden], width)
    g["right_w"], g["right_b"], d_right = _lstm_back(p["right_w"], kept_right, d_both[::-1, :, hidden:], width)
    g["embed"] = np.zeros_like(p["embed"])
    np.add.at(g["embed"], codes.T, d_left + d_right[::-1])
    return float((total - told).mean()), g


def trained(codes, tags, n_tags, steps=260, batch=96, embedding=12, hidden=24, rate=0.015, seed=5):
    """Parameters fitted to labelled windows with Adam."""
    rng = np.random.default_rng(seed)
    p = {k: v.astype(np.float32) for k, v in new_parameters(n_tags, embedding, hidden, rng).items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.integers(0, len(codes), batch)
        _, gradients = loss_gradients(p, codes[some], tags[some])
        size = np.sqrt(sum(float((g**2).sum()) for g in gradients.values()))
        slow = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in gradients.items():
            g = g * min(1.0, 5.0 / (size + 1e-9))
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            p[k] = (p[k] - slow * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return p


def decoded(p, codes) -> np.ndarray:
    """The likeliest tags of each window (Viterbi)."""
    scores, _ = _scores(p, codes)
    steps, batch, _ = scores.shape
    best, came = scores[0], np.empty(scores.shape, dtype=np.int8)
    for t in range(1, steps):
        ways = best[:, :, None] + p["move"]
        came[t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[t]
    out, rows = np.empty((steps, batch), dtype=np.int8), np.arange(batch)
    out[-1] = best.argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        out[t - 1] = came[t][rows, out[t]]
    return out.T

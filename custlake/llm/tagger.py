"""A character tagger in numpy: a bidirectional LSTM under a conditional random field.

Arrays run over (position, window, feature).  All windows have the same length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(symbols: np.ndarray, given: np.ndarray, carried: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each position; ``given`` has a row for each symbol.  Also what the way back needs."""
    size = carried.shape[0]
    state = memory = np.zeros((symbols.shape[1], size), dtype=np.float32)
    states, trail = [], []
    for row in symbols:
        z = given[row] + state @ carried
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        keep, write, show = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, previous = memory, state
        memory = keep * memory + write * new
        shown = np.tanh(memory)
        state = show * shown
        states.append(state)
        trail.append((keep, write, show, new, before, previous, shown))
    return np.stack(states), trail


def _lstm_gradient(symbols: np.ndarray, given: np.ndarray, carried: np.ndarray, trail: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_given, d_carried = np.zeros_like(given), np.zeros_like(carried)
    d_state = d_memory = np.zeros_like(slope[0])
    for t in range(len(symbols) - 1, -1, -1):
        keep, write, show, new, before, previous, shown = trail[t]
        d_state = d_state + slope[t]
        d_memory = d_memory + d_state * show * (1 - shown**2)
        z = np.concatenate(
            [d_memory * before * keep * (1 - keep), d_memory * new * write * (1 - write), d_state * shown * show * (1 - show), d_memory * write * (1 - new**2)],
            axis=1,
        )
        np.add.at(d_given, symbols[t], z)
        d_carried += previous.T @ z
        d_state, d_memory = z @ carried.T, d_memory * keep
    return d_given, d_carried


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """``parameters``: input and carried weights of both directions, output weights, tag transitions."""

    parameters: list[np.ndarray]

    @classmethod
    def new(cls, symbols: int, tags: int, size: int = 24, seed: int = 0) -> Tagger:
        random = np.random.default_rng(seed)
        shapes = [(symbols, 4 * size), (size, 4 * size)] * 2 + [(2 * size + 1, tags), (tags, tags)]
        return cls([random.normal(0, 0.2, s).astype(np.float32) for s in shapes])

    def _scores(self, symbols: np.ndarray):
        ahead, ahead_carried, back, back_carried, out, _ = self.parameters
        one, trail_one = _lstm(symbols, ahead, ahead_carried)
        two, trail_two = _lstm(symbols[::-1], back, back_carried)
        seen = np.concatenate([one, two[::-1], np.ones((*symbols.shape, 1), np.float32)], axis=2)
        return seen @ out, seen, trail_one, trail_two

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss of a window (negative log-likelihood of its tags) and its gradient."""
        ahead, ahead_carried, back, back_carried, out, moves = self.parameters
        scores, seen, trail_one, trail_two = self._scores(symbols)
        length, windows = symbols.shape
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, length):
            forward[t] = scores[t] + _log_sum(forward[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(moves + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        d_scores = np.exp(forward + backward - total[:, None])
        pairs = forward[:-1, :, :, None] + moves + (scores[1:] + backward[1:])[:, :, None, :] - total[:, None, None]
        d_moves = np.exp(pairs).sum((0, 1))
        np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
        at = np.ogrid[:length, :windows]
        loss = total.sum() - scores[at[0], at[1], tags].sum() - moves[tags[:-1], tags[1:]].sum()
        d_scores[at[0], at[1], tags] -= 1
        d_out = np.tensordot(seen, d_scores, ((0, 1), (0, 1)))
        d_seen = d_scores @ out.T
        size = ahead_carried.shape[0]
        one = _lstm_gradient(symbols, ahead, ahead_carried, trail_one, d_seen[:, :, :size])
        two = _lstm_gradient(symbols[::-1], back, back_carried, trail_two, d_seen[::-1, :, size : 2 * size])
        return float(loss) / windows, [g / windows for g in (*one, *two, d_out, d_moves)]

    def fit(self, batches, rate: float = 0.01) -> float:
        """Learn from batches of (symbols, tags) by Adam; returns the mean loss of the last ones."""
        mean, spread, losses = [0.0] * len(self.parameters), [0.0] * len(self.parameters), []
        for step, (symbols, tags) in enumerate(batches, 1):
            loss, gradient = self.gradient(symbols, tags)
            losses.append(loss)
            for k, g in enumerate(gradient):
                g = np.clip(g, -1, 1)
                mean[k], spread[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * spread[k] + 0.01 * g * g
                size = rate / (1 + step / 200) * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
                self.parameters[k] = (self.parameters[k] - size).astype(np.float32)
        return float(np.mean(losses[-20:])) if losses else 0.0

    def tag(self, symbols: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores, moves = self._scores(symbols)[0], self.parameters[-1]
        best, came = scores[0], []
        for row in scores[1:]:
            options = best[:, :, None] + moves
            came.append(options.argmax(1))
            best = options.max(1) + row
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(tags[-1])), tags[-1]])
        return np.stack(tags[::-1])

"""Character tagger: a bidirectional LSTM with a conditional random field on top, in numpy.

All windows of a batch have the same length, so every step works on one matrix.
Training keeps what its gradients need; reading new text does without, which
makes it several times as fast.
Tag 0 is "outside"; kind k has tag 2k+1 for its first character and 2k+2 for
the others, and the allowed sequences of tags are built into the transitions.
"""

from __future__ import annotations

import numpy as np

PAD = 0
CHARACTERS = 100
_FORBIDDEN = -1e4


def character_codes(text: str) -> np.ndarray:
    """Codes of a text's characters: printable ASCII one by one, the rest by kind.  0 is kept for padding."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where((points >= 32) & (points < 127), points - 31, np.where(points < 32, 96, np.where(points < 0x250, 97, 98))).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    def __init__(self, kinds: int, hidden: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, 2 * kinds + 1

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        self.weights = {
            "in0": small(CHARACTERS, 4 * hidden), "in1": small(CHARACTERS, 4 * hidden),
            "back0": small(hidden, 4 * hidden), "back1": small(hidden, 4 * hidden),
            "out": small(2 * hidden, self.tags), "bias": np.zeros(self.tags, np.float32),
            "move": np.zeros((self.tags, self.tags), np.float32),
        }
        self.allowed = np.zeros((self.tags, self.tags), np.float32)
        for inner in range(2, self.tags, 2):
            self.allowed[:, inner] = _FORBIDDEN
            self.allowed[[inner - 1, inner], inner] = 0

    def _read(self, codes: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States of one reading direction and what its gradient needs."""
        h = self.hidden
        inputs, back = self.weights[f"in{way}"], self.weights[f"back{way}"]
        steps = range(codes.shape[1]) if way == 0 else range(codes.shape[1] - 1, -1, -1)
        state = cell = np.zeros((len(codes), h), np.float32)
        states, trace = np.empty((*codes.shape, h), np.float32), []
        for t in steps:
            z = inputs[codes[:, t]] + state @ back
            gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            before, cell_before = state, cell
            cell = gates[:, h:2 * h] * cell + gates[:, :h] * new
            bent = np.tanh(cell)
            state = gates[:, 2 * h:] * bent
            states[:, t] = state
            trace.append((t, gates, new, before, cell_before, bent))
        return states, trace

    def _states(self, codes: np.ndarray, way: int) -> np.ndarray:
        """States of one reading direction, by step; sigmoids are taken as shifted hyperbolic tangents."""
        h, (n, length) = self.hidden, codes.shape
        halves = np.repeat(np.array([0.5, 1.0], np.float32), [3 * h, h])
        inputs, back = self.weights[f"in{way}"] * halves, self.weights[f"back{way}"] * halves
        columns = np.ascontiguousarray(codes.T)
        states = np.empty((length, n, h), np.float32)
        state, cell, z = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32), np.empty((n, 4 * h), np.float32)
        for t in range(length) if way == 0 else range(length - 1, -1, -1):
            np.matmul(state, back, out=z)
            z += inputs[columns[t]]
            np.tanh(z, out=z)
            doubled = z[:, :3 * h]
            doubled += 1
            cell *= doubled[:, h:2 * h]
            cell += doubled[:, :h] * z[:, 3 * h:]
            cell *= 0.5
            state = states[t]
            np.tanh(cell, out=state)
            state *= doubled[:, 2 * h:]
            state *= 0.5
        return states

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Score of every tag at every character, before transitions."""
        h, out = self.hidden, self.weights["out"]
        scores = self._states(codes, 0) @ out[:h]
        scores += self._states(codes, 1) @ out[h:]
        scores += self.weights["bias"]
        return scores.transpose(1, 0, 2)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best allowed tag sequence of every window."""
        move = self.weights["move"] + self.allowed
        best = scores[:, 0].copy()
        best[:, 2::2] += _FORBIDDEN
        origins = []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + move
            origin = paths.argmax(axis=1)
            best = np.take_along_axis(paths, origin[:, None], 1)[:, 0] + scores[:, t]
            origins.append(origin)
        tags = np.empty(scores.shape[:2], dtype=np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(origins) - 1, -1, -1):
            tags[:, t] = np.take_along_axis(origins[t], tags[:, t + 1, None], 1)[:, 0]
        return tags

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of a batch and its gradient: expected minus observed tags, carried back through both readings."""
        n, length = codes.shape
        h = self.hidden
        runs = [self._read(codes, way) for way in (0, 1)]
        states = np.concatenate((runs[0][0], runs[1][0]), axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        move = self.weights["move"] + self.allowed
        first = np.zeros(self.tags, np.float32)
        first[2::2] = _FORBIDDEN
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + first
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + move, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(move + (behind[:, t + 1] + scores[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        d_scores = np.exp(ahead + behind - total[:, None, None])
        d_move = np.zeros_like(move)
        for t in range(1, length):
            pair = ahead[:, t - 1, :, None] + move + (scores[:, t] + behind[:, t])[:, None, :] - total[:, None, None]
            d_move += np.exp(pair).sum(axis=0)
        rows, places = np.arange(n)[:, None], np.arange(length)
        gold = scores[rows, places, tags].sum() + move[tags[:, :-1], tags[:, 1:]].sum()
        d_scores[rows, places, tags] -= 1
        np.subtract.at(d_move, (tags[:, :-1], tags[:, 1:]), 1)
        grads = {"out": np.einsum("nth,ntk->hk", states, d_scores), "bias": d_scores.sum(axis=(0, 1)), "move": d_move}
        d_states = d_scores @ self.weights["out"].T
        chosen = (codes.reshape(-1, 1) == np.arange(CHARACTERS)).astype(np.float32)
        for way, (_, trace) in enumerate(runs):
            back = self.weights[f"back{way}"]
            d_inputs, d_back = np.empty((n, length, 4 * h), np.float32), np.zeros_like(back)
            d_state = d_cell = np.zeros((n, h), np.float32)
            for t, gates, new, before, cell_before, bent in reversed(trace):
                d_state = d_state + d_states[:, t, way * h:(way + 1) * h]
                enter, keep, show = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
                d_cell = d_cell + d_state * show * (1 - bent * bent)
                d_gates = np.concatenate((d_cell * new, d_cell * cell_before, d_state * bent), axis=1) * gates * (1 - gates)
                d_z = np.concatenate((d_gates, d_cell * enter * (1 - new * new)), axis=1)
                d_inputs[:, t] = d_z
                d_back += before.T @ d_z
                d_state, d_cell = d_z @ back.T, d_cell * keep
            grads[f"in{way}"], grads[f"back{way}"] = chosen.T @ d_inputs.reshape(n * length, -1), d_back
        return float(total.sum() - gold) / n, {k: g / n for k, g in grads.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.02, seed: int = 5) -> list[float]:
        """Train with Adam on labelled windows; returns the mean loss of each epoch."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step, losses = 0, []
        for _ in range(epochs):
            order, epoch = rng.permutation(len(codes)), []
            for at in range(0, len(codes), batch):
                pick = order[at:at + batch]
                loss, grads = self._gradients(codes[pick], tags[pick])
                epoch.append(loss)
                step += 1
                for k, g in grads.items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            losses.append(float(np.mean(epoch)) if epoch else 0.0)
        return losses

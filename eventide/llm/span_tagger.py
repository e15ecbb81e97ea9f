"""A character tagger: a bidirectional LSTM whose tags are decoded with learnt transitions (CRF)."""

from __future__ import annotations

import numpy as np

from eventide.llm.labelled import sigmoid

#: Inputs: padding, ASCII, and one each for other letters and other characters.
_LETTER, _OTHER, INPUTS = 128, 129, 130


def character_inputs(text: str) -> np.ndarray:
    """The input number of every character; padding is 0."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(codes < 128, np.maximum(codes, 1), np.where(codes < 0x2000, _LETTER, _OTHER)).astype(np.int64)


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SpanTagger:
    """Tags each character of equally long windows; tag 0 means outside of all spans."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 7):
        r = np.random.default_rng(seed)
        self.hidden = hidden
        bias = np.zeros((2, 1, 4 * hidden))
        bias[:, :, hidden : 2 * hidden] = 1  # remember at first
        shapes = {"inputs": (2, INPUTS, 4 * hidden), "state": (2, hidden, 4 * hidden), "output": (2 * hidden, tags), "moves": (tags, tags)}
        self.w = {name: (r.standard_normal(shape) * 0.2).astype(np.float32) for name, shape in shapes.items()}
        self.w |= {"bias": bias.astype(np.float32), "output_bias": np.zeros(tags, np.float32)}

    def _read(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        # Both directions run side by side: axis 0 is the direction.
        both = np.stack([x, x[:, ::-1]])
        n, steps, size = len(x), x.shape[1], self.hidden
        h = c = np.zeros((2, n, size), np.float32)
        out, trace = np.empty((steps, 2, n, size), np.float32), []
        way = np.arange(2)[:, None]
        for t in range(steps):
            z = self.w["inputs"][way, both[:, :, t]] + h @ self.w["state"] + self.w["bias"]
            gates, new = sigmoid(z[..., : 3 * size]), np.tanh(z[..., 3 * size :])
            before = (h, c)
            c = gates[..., size : 2 * size] * c + gates[..., :size] * new
            tanh_c = np.tanh(c)
            h = out[t] = gates[..., 2 * size :] * tanh_c
            trace.append((before, gates, new, tanh_c))
        joined = np.concatenate([out[:, 0], out[::-1, 1]], axis=2).transpose(1, 0, 2)
        return joined, trace

    def _emissions(self, joined: np.ndarray) -> np.ndarray:
        return joined @ self.w["output"] + self.w["output_bias"]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        joined, trace = self._read(x)
        e, moves = self._emissions(joined), self.w["moves"]
        n, steps, tags = e.shape
        ahead, back = np.empty_like(e), np.zeros_like(e)
        ahead[:, 0] = e[:, 0]
        for t in range(1, steps):
            ahead[:, t] = e[:, t] + _sum_exp(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            back[:, t] = _sum_exp(moves + (e[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = _sum_exp(ahead[:, -1], 1)[:, None, None]
        d_e = np.exp(ahead + back - total)
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (e + back)[:, 1:, None] - total[..., None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        d_e[np.arange(n)[:, None], np.arange(steps), y] -= 1
        grads = {name: np.zeros_like(w) for name, w in self.w.items()}
        grads["moves"], grads["output_bias"] = pairs, d_e.sum(axis=(0, 1))
        grads["output"] = np.einsum("nth,ntk->hk", joined, d_e, optimize=True)
        d_joined = (d_e @ self.w["output"].T).transpose(1, 0, 2)
        size = self.hidden
        d_out = np.stack([d_joined[..., :size], d_joined[::-1, :, size:]], axis=1)
        both, d_h, d_c = np.stack([x, x[:, ::-1]]), 0, 0
        for t in range(steps - 1, -1, -1):
            (h, c), gates, new, tanh_c = trace[t]
            i, f, o = gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size :]
            d_h = d_h + d_out[t]
            d_c = d_c + d_h * o * (1 - tanh_c**2)
            d_z = np.concatenate([d_c * new * i * (1 - i), d_c * c * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - new**2)], axis=2)
            grads["state"] += h.transpose(0, 2, 1) @ d_z
            grads["bias"] += d_z.sum(axis=1, keepdims=True)
            for way in range(2):
                np.add.at(grads["inputs"][way], both[way, :, t], d_z[way])
            d_h, d_c = d_z @ self.w["state"].transpose(0, 2, 1), d_c * f
        return {name: g / n for name, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02) -> "SpanTagger":
        """Learn from windows `x` of inputs and their tags `y` (Adam over shuffled batches)."""
        r = np.random.default_rng(3)
        mean = {k: np.zeros_like(w) for k, w in self.w.items()}
        spread = {k: np.zeros_like(w) for k, w in self.w.items()}
        step = 0
        for _ in range(epochs):
            order = r.permutation(len(x))
            for at in range(0, len(x), batch):
                step += 1
                for k, g in self._gradients(x[order[at : at + batch]], y[order[at : at + batch]]).items():
                    g = np.clip(g, -1, 1)
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.01 * (g * g - spread[k])
                    change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
                    self.w[k] = (self.w[k] - rate * change).astype(np.float32)
        return self

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The likeliest sequence of tags of each window."""
        e = self._emissions(self._read(x)[0])
        n, steps, tags = e.shape
        came, score = np.empty((steps, n, tags), np.int8), e[:, 0]
        for t in range(1, steps):
            ways = score[:, :, None] + self.w["moves"]
            came[t] = ways.argmax(axis=1)
            score = ways.max(axis=1) + e[:, t]
        out = np.empty((n, steps), np.int8)
        out[:, -1] = score.argmax(axis=1)
        for t in range(steps - 1, 0, -1):
            out[:, t - 1] = came[t][np.arange(n), out[:, t]]
        return out

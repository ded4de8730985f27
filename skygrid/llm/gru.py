"""A gated recurrent language model in numpy with a class-factored output.

A word's probability is that of its class times that of the word within the class, so the
cost of an output grows with the square root of the vocabulary.  Training reads whole texts:
it backpropagates through windows of bounded length, and the state is carried from window
to window until the text ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import islice

import numpy as np

HIDDEN = 16
WINDOW = 16
# Texts that are scored side by side, and those that are learned from side by side.
SIDE = 1024
LEARN_SIDE = 512
# Up to so many words take their classes' weights one by one, more are sorted by class.
FEW = 256
# Spread of the first weights where it is not 0.15.
START = {"x": 0.5, "p": 0.25, "w": 0.02, "c": 0.02}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.negative(x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    """The rows' probabilities, in place of ``x``."""
    # Columns side by side are compared faster than the few numbers of each row.
    x -= np.ascontiguousarray(x.T).max(0)[:, None]
    np.exp(x, out=x)
    x /= x.sum(1, keepdims=True)
    return x


class Gru:
    """Weights by name; ``x`` holds a vector for each word, ``p`` takes it to the gates."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w, self.classes = weights, len(weights["cb"])

    @classmethod
    def expecting(cls, shares: np.ndarray, seed: int = 5) -> Gru:
        """An untrained model that gives every word its share, whatever came before."""
        rng, n = np.random.default_rng(seed), math.isqrt(len(shares) - 1) + 1
        sizes = {"x": (n * n, HIDDEN), "p": (HIDDEN, 3 * HIDDEN), "h": (HIDDEN, 3 * HIDDEN), "c": (HIDDEN, n), "w": (n, HIDDEN, n)}
        weights = {k: rng.normal(0, START.get(k, 0.15), s).astype(np.float32) for k, s in sizes.items()}
        shares = np.append(shares, np.full(n * n - len(shares), 1e-12)).reshape(n, n)
        weights["cb"] = np.log(shares.sum(1)).astype(np.float32)
        weights["wb"] = np.log(shares / shares.sum(1, keepdims=True)).astype(np.float32)
        return cls(weights)

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.w.values()])

    def with_flat(self, flat: np.ndarray) -> Gru:
        out, at = {}, 0
        for k, v in self.w.items():
            out[k] = flat[at : at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size
        return Gru(out)

    def inputs(self) -> np.ndarray:
        """What each word adds to the gates."""
        return self.w["x"] @ self.w["p"]

    def step(self, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after words with inputs ``x``, and what its gradients need."""
        h = state @ self.w["h"]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + h[:, : 2 * HIDDEN])
        new = np.tanh(x[:, 2 * HIDDEN :] + gates[:, :HIDDEN] * h[:, 2 * HIDDEN :])
        return new + gates[:, HIDDEN:] * (state - new), gates, new, h[:, 2 * HIDDEN :]

    def _likelihood(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Natural log probability of each id after its state."""
        kind = ids // self.classes
        order = np.argsort(kind.astype(np.uint16), kind="stable")
        states, kind, word = states[order], kind[order], (ids % self.classes)[order]
        cuts = np.searchsorted(kind, np.arange(self.classes + 1))
        if len(ids) <= FEW:
            inner = (states[:, None] @ self.w["w"][kind])[:, 0] + self.w["wb"][kind]
        else:
            inner = np.concatenate([states[a:b] @ self.w["w"][k] + self.w["wb"][k] for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a])
        outer, at, ones = states @ self.w["c"] + self.w["cb"], np.arange(len(ids)), np.ones(self.classes, np.float32)
        out = np.empty(len(ids))
        out[order] = outer[at, kind] + inner[at, word] - np.log(np.exp(outer) @ ones) - np.log(np.exp(inner) @ ones)
        return out

    def _output_gradients(self, states: np.ndarray, ids: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the negated log likelihood: those of the output weights as (rows,
        values), with only the classes that occur, and those of the states."""
        kind, word = ids // self.classes, ids % self.classes
        wrong = _softmax(states @ self.w["c"] + self.w["cb"])
        wrong[np.arange(len(ids)), kind] -= 1
        out = {"c": (slice(None), states.T @ wrong), "cb": (slice(None), wrong.sum(0))}
        back = wrong @ self.w["c"].T
        order = np.argsort(kind.astype(np.uint16), kind="stable")
        present, cuts = np.unique(kind[order], return_index=True)
        if len(ids) <= FEW:
            own, kind, at = states[order], kind[order], np.arange(len(ids))
            wrong = _softmax((own[:, None] @ self.w["w"][kind])[:, 0] + self.w["wb"][kind])
            wrong[at, word[order]] -= 1
            back[order] += (self.w["w"][kind] @ wrong[:, :, None])[:, :, 0]
            return out | {"w": (present, np.add.reduceat(own[:, :, None] * wrong[:, None], cuts)), "wb": (present, np.add.reduceat(wrong, cuts))}, back
        own, parts = states[order], list(zip(present, cuts, [*cuts[1:], len(ids)], strict=True))
        wrong, turned = self.w["wb"][kind[order]], np.empty_like(own)
        for k, a, b in parts:
            wrong[a:b] += own[a:b] @ self.w["w"][k]
        wrong = _softmax(wrong)
        wrong[np.arange(len(ids)), word[order]] -= 1
        inner, bias = np.empty((len(present), HIDDEN, self.classes), np.float32), np.empty((len(present), self.classes), np.float32)
        for i, (k, a, b) in enumerate(parts):
            inner[i], bias[i] = own[a:b].T @ wrong[a:b], wrong[a:b].sum(0)
            turned[a:b] = wrong[a:b] @ self.w["w"][k].T
        back[order] += turned
        return out | {"w": (present, inner), "wb": (present, bias)}, back

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log probability of each text, given as joined ids and lengths.  Texts run
        side by side, longest first; their state is carried through all windows."""
        order = np.argsort(-lengths, kind="stable")
        begin = (np.cumsum(lengths) - lengths)[order]
        size = lengths[order]
        total, state = np.zeros(len(lengths)), np.zeros((len(lengths), HIDDEN), np.float32)
        ids, inputs = np.append(ids, 0), self.inputs()
        for a in range(0, int(size.max(initial=0)), WINDOW):
            running = int(np.searchsorted(-size, -a))
            at = a + np.arange(WINDOW)[:, None]
            for side in range(0, running, SIDE):
                part = slice(side, min(side + SIDE, running))
                valid = at < size[part]
                words = ids[np.where(valid, begin[part] + at, len(ids) - 1)]
                states, now = np.empty((*words.shape, HIDDEN), np.float32), state[part]
                for t in range(WINDOW):
                    states[t] = now
                    now = self.step(inputs[words[t]], now)[0]
                state[part] = now
                total[part] += np.bincount(np.nonzero(valid)[1], self._likelihood(states[valid], words[valid]), words.shape[1])
        out = np.empty(len(lengths))
        out[order] = total
        return out

    def gradients(self, words: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Summed gradients over one window ``words`` (time, text), as (rows, values), and the
        state after it; -1 is past a text's end."""
        valid, ids = words >= 0, np.maximum(words, 0)
        states, new, inner = (np.empty((len(words) + more, words.shape[1], HIDDEN), np.float32) for more in (1, 0, 0))
        gates, given = np.empty((*words.shape, 2 * HIDDEN), np.float32), self.inputs()[ids]
        states[0] = state
        for t in range(len(words)):
            states[t + 1], gates[t], new[t], inner[t] = self.step(given[t], states[t])
        after, states = states[-1], states[:-1]
        back = np.zeros_like(states)
        g, back[valid] = self._output_gradients(states[valid], ids[valid])

        # How a change of the next state moves each gate, for all steps at once.
        reset, keep = gates[..., :HIDDEN], gates[..., HIDDEN:]
        to_new = (1 - keep) * (1 - new * new)
        to_reset, to_keep = to_new * inner * reset * (1 - reset), (states - new) * keep * (1 - keep)
        to_inner = to_new * reset
        moved, carries, carry = np.empty((*words.shape, 3 * HIDDEN), np.float32), np.empty_like(states), np.zeros_like(state)
        for t in reversed(range(len(words))):
            carries[t] = carry
            np.multiply(carry, to_reset[t], out=moved[t, :, :HIDDEN])
            np.multiply(carry, to_keep[t], out=moved[t, :, HIDDEN : 2 * HIDDEN])
            np.multiply(carry, to_inner[t], out=moved[t, :, 2 * HIDDEN :])
            carry = carry * keep[t] + moved[t] @ self.w["h"].T + back[t]
        recurrent = states.reshape(-1, HIDDEN).T @ moved.reshape(-1, 3 * HIDDEN)
        moved[..., 2 * HIDDEN :] = carries * to_new

        # Equal words have equal inputs, so their gradients are added up first.
        flat = ids[valid]
        order = np.argsort(flat.astype(np.min_scalar_type(len(self.w["x"]) - 1)), kind="stable")
        rows, cuts = np.unique(flat[order], return_index=True)
        sums = np.add.reduceat(moved.reshape(-1, 3 * HIDDEN)[np.flatnonzero(valid)[order]], cuts)
        return g | {"h": (slice(None), recurrent), "p": (slice(None), self.w["x"][rows].T @ sums), "x": (rows, sums @ self.w["p"].T)}, after

    def fit(self, texts: Iterable[np.ndarray], rate: float) -> int:
        """One pass of Adagrad over all words of ``texts`` (ids); returns their number.

        Texts run side by side, each from its first word to its last with its state carried
        along, and the next text begins where one has ended.  Gradients are summed, so every
        word weighs the same however many texts still run."""
        texts, running, seen = iter(texts), [], 0
        state, squares = np.zeros((0, HIDDEN), np.float32), {k: np.ones_like(v) for k, v in self.w.items()}
        while True:
            running += [x for x in islice(texts, LEARN_SIDE - len(running)) if len(x)]
            if not running:
                return seen
            state = np.concatenate([state, np.zeros((len(running) - len(state), HIDDEN), np.float32)])
            words = np.full((WINDOW, len(running)), -1, np.int64)
            for i, text in enumerate(running):
                words[: len(text), i] = text[:WINDOW]
            g, state = self.gradients(words, state)
            for k, (rows, x) in g.items():
                squares[k][rows] += x * x
                self.w[k][rows] -= np.float32(rate) * x / np.sqrt(squares[k][rows])
            seen += int((words >= 0).sum())
            state = state[[len(x) > WINDOW for x in running]]
            running = [x[WINDOW:] for x in running if len(x) > WINDOW]

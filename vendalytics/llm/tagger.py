"""A character tagger: a bidirectional LSTM whose outputs pass through CRF transitions, in numpy."""

from __future__ import annotations

import string

import numpy as np

# Characters a window has, and from one window to the next.
WINDOW = 64
STRIDE = WINDOW // 2
HIDDEN = 24
BATCH = 64
EPOCHS = 6
LEARNING_RATE = 0.03
WINDOWS_PER_STEP = 512


def _symbol_table() -> np.ndarray:
    """Symbol of each character up to 128, which stands for all further ones: letters without case, one for all digits.

    0 is left for padding, 1 is all else.
    """
    table = np.ones(129, np.uint8)
    signs = string.ascii_lowercase + "0" + string.punctuation + " \n"
    for i, sign in enumerate(signs, 2):
        table[[ord(sign), ord(sign.upper())]] = i
    table[[ord(d) for d in string.digits]] = table[ord("0")]
    return table


SYMBOL = _symbol_table()
SYMBOLS = int(SYMBOL.max()) + 1


def symbols(text: str) -> np.ndarray:
    """One symbol per code point."""
    return SYMBOL.take(np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip")


class Tagger:
    """Gives each character of windows a tag from 0 to ``tags - 1``."""

    def __init__(self, tags: int, seed: int = 0):
        pick = np.random.default_rng(seed)

        def start(*shape, scale=0.2):
            return pick.normal(0, scale, shape).astype(np.float32)

        # Gates are ordered input, forget, output, new value; the first axis is the direction.
        self.weights = {"inputs": start(2, SYMBOLS, 4 * HIDDEN), "hidden": start(2, HIDDEN, 4 * HIDDEN),
                        "output": start(2, HIDDEN, tags), "bias": start(tags, scale=0), "moves": start(tags, tags, scale=0)}
        self.weights["inputs"][:, :, HIDDEN:2 * HIDDEN] += 1
        # All gates take one tanh: a sigmoid is a tanh of half the value, halved and raised.
        self.half = np.repeat(np.float32([0.5, 0.5, 0.5, 1]), HIDDEN)
        self.lift = np.repeat(np.float32([0.5, 0.5, 0.5, 0]), HIDDEN)

    def _run(self, text: np.ndarray):
        """Gates, cells and outputs of both directions as (step, direction, window, value), and each tag's score."""
        w, (n, steps) = self.weights, text.shape
        read = np.stack((text.T, text.T[::-1]), axis=1)
        gates = w["inputs"][np.arange(2)[None, :, None], read]
        cells = np.zeros((steps + 1, 2, n, HIDDEN), np.float32)
        outputs = np.zeros((steps + 1, 2, n, HIDDEN), np.float32)
        for t in range(steps):
            gate = gates[t]
            gate += outputs[t - 1] @ w["hidden"]
            gate *= self.half
            np.tanh(gate, out=gate)
            gate *= self.half
            gate += self.lift
            i, f, o, new = np.split(gate, 4, axis=2)
            cells[t] = f * cells[t - 1] + i * new
            outputs[t] = o * np.tanh(cells[t])
        scores = outputs[:-1, 0] @ w["output"][0] + (outputs[:-1, 1] @ w["output"][1])[::-1] + w["bias"]
        return read, gates, cells, outputs, scores

    def tag(self, text: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window, by the Viterbi algorithm."""
        found = np.zeros(text.shape, np.uint8)
        for start in range(0, len(text), WINDOWS_PER_STEP):
            scores = self._run(text[start:start + WINDOWS_PER_STEP])[4]
            came, best = [], scores[0]
            for score in scores[1:]:
                ways = best[:, :, None] + self.weights["moves"]
                came.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + score
            at = best.argmax(axis=1)
            found[start:start + len(at), -1] = at
            for t in range(len(came) - 1, -1, -1):
                at = came[t][np.arange(len(at)), at]
                found[start:start + len(at), t] = at
        return found

    def gradients(self, text: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tag sequences."""
        w, n, steps = self.weights, *text.shape
        read, gates, cells, outputs, scores = self._run(text)
        moves, truth = np.exp(w["moves"]), np.eye(len(w["bias"]), dtype=np.float32)[tags.T]
        # Shares of all paths up to each step, and from it on; each is scaled to a sum of one.
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = emit.copy(), np.ones_like(emit)
        ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            ahead[t] *= ahead[t - 1] @ moves
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
            behind[-t - 1] = (behind[-t] * emit[-t]) @ moves.T
            behind[-t - 1] /= behind[-t - 1].sum(axis=1, keepdims=True)
        share = ahead * behind
        share /= share.sum(axis=2, keepdims=True)
        wrong = (share - truth) / n
        left, right = ahead[:-1], behind[1:] * emit[1:]
        left = left / ((left @ moves) * right).sum(axis=2, keepdims=True)
        pairs = moves * np.tensordot(left, right, ((0, 1), (0, 1))) - np.tensordot(truth[:-1], truth[1:], ((0, 1), (0, 1)))
        both = np.stack((wrong, wrong[::-1]), axis=1)
        d_out = both @ w["output"].transpose(0, 2, 1)
        result = {"moves": pairs / n, "bias": wrong.sum(axis=(0, 1)),
                  "output": np.einsum("tdbh,tdbk->dhk", outputs[:-1], both, optimize=True)}
        d_gates, later, d_cell = np.empty_like(gates), 0, 0
        for t in range(steps - 1, -1, -1):
            i, f, o, new = np.split(gates[t], 4, axis=2)
            d, bent = d_out[t] + later, np.tanh(cells[t])
            d_cell = d_cell + d * o * (1 - bent * bent)
            d_gates[t] = np.concatenate((d_cell * new * i * (1 - i), d_cell * cells[t - 1] * f * (1 - f),
                                         d * bent * o * (1 - o), d_cell * i * (1 - new * new)), axis=2)
            d_cell = d_cell * f
            later = d_gates[t] @ w["hidden"].transpose(0, 2, 1)
        before = np.concatenate((outputs[-1:], outputs[:-2]))
        result["hidden"] = np.einsum("tdbh,tdbg->dhg", before, d_gates, optimize=True)
        met = np.eye(SYMBOLS, dtype=np.float32)[read]
        result["inputs"] = np.einsum("tdbs,tdbg->dsg", met, d_gates, optimize=True)
        return result

    def train(self, text: np.ndarray, tags: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> None:
        """Fit to windows of symbols with their tags, by Adam over shuffled batches with a falling rate."""
        pick, mean, square, step = np.random.default_rng(seed), {}, {}, 0
        total = epochs * -(-len(text) // BATCH)
        for _ in range(epochs):
            order = pick.permutation(len(text))
            for start in range(0, len(order), BATCH):
                rows, step = order[start:start + BATCH], step + 1
                rate = LEARNING_RATE * (1 - (step - 1) / total)
                for name, slope in self.gradients(text[rows], tags[rows]).items():
                    slope = np.clip(slope, -1, 1)
                    mean[name] = 0.9 * mean.get(name, 0) + 0.1 * slope
                    square[name] = 0.999 * square.get(name, 0) + 0.001 * slope * slope
                    self.weights[name] -= (rate * mean[name] / (1 - 0.9**step) / (
                        np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)

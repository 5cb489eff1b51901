"""A gated recurrent word model in numpy: reads texts word by word and predicts each next word.

The output is factored into classes of words of similar frequency: the
probability of a word is that of its class times its share of the class, so a
step weighs some hundred candidates instead of the whole vocabulary. The last
class stands for all words outside the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STATE = 32
CLASS_WORDS = 64
LEARNING_RATE = 0.3
# A window ends the way back for errors, not the state: that is carried on to the end of a text.
_WINDOW_TOKENS, _SHORTEST_WINDOW, _LONGEST_WINDOW = 512, 16, 256
_SCORED_TOKENS = 1 << 15
_TEXTS_AT_ONCE = 32
END = 0


class GatedModel:
    """Parameters by name, each an array of 32-bit floats."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.p = parameters
        self.squares = {name: np.full_like(values, 1e-4) for name, values in parameters.items()}

    @classmethod
    def for_counts(cls, counts: np.ndarray, rare: int, state: int = STATE, class_words: int = CLASS_WORDS) -> "GatedModel":
        """An untrained model, which gives every word its share of the corpus whatever came before.

        ``counts`` has a count for each word of the vocabulary, the most frequent
        first but for the text end at 0; ``rare`` counts all other words.
        """
        classes = -(-len(counts) // class_words) + 1
        slots = np.zeros((classes, class_words))
        slots.flat[: len(counts)] = counts
        slots[-1, 0] = rare
        random = np.random.default_rng(11)
        log = lambda values: np.log(np.maximum(values, 1e-9))
        parameters = {
            "inputs": random.normal(0, 0.1, ((classes - 1) * class_words + 1, 3 * state)),
            "hidden": random.normal(0, 0.5 / state**0.5, (state, 3 * state)),
            "classes": np.zeros((state, classes)),
            "class_bias": log(slots.sum(axis=1)) - log(slots.sum()),
            "words": np.zeros((classes, state, class_words)),
            "word_bias": log(slots) - log(slots.sum(axis=1, keepdims=True)),
        }
        return cls({name: values.astype(np.float32) for name, values in parameters.items()})

    @property
    def rare(self) -> int:
        """The number that stands for words outside the vocabulary."""
        return len(self.p["inputs"]) - 1

    def flat(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.p.values()])

    def with_values(self, flat: np.ndarray) -> "GatedModel":
        """A model of the same shape with other values."""
        ends = np.cumsum([values.size for values in self.p.values()])
        parts = np.split(flat.astype(np.float32), ends[:-1])
        return GatedModel({name: part.reshape(values.shape) for (name, values), part in zip(self.p.items(), parts)})

    def _step(self, state: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading ``words``, one for each text, and what the way back needs."""
        size = state.shape[1]
        own, carried = self.p["inputs"].take(words, axis=0), state @ self.p["hidden"]
        gates = own[:, : 2 * size] + carried[:, : 2 * size]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset, carried = gates[:, :size], gates[:, size:], carried[:, 2 * size :]
        fresh = reset * carried
        fresh += own[:, 2 * size :]
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= keep
        after += fresh
        return after, state, words, keep, reset, carried, fresh

    def _predict(self, states: np.ndarray, words: np.ndarray, gradients: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word after its state, and the gradient of their sum by the states."""
        weights, learning = self.p["words"], gradients is not None
        place, slot = np.divmod(words, weights.shape[2])
        found, errors = _log_softmax(states @ self.p["classes"] + self.p["class_bias"], place, learning)
        # Words of one class lie together, so each class takes one product; all else is done for all of them at once.
        order = np.argsort(place, kind="stable")
        sorted_place = place[order]
        order = order[: np.searchsorted(sorted_place, len(weights) - 1)]
        sorted_place = sorted_place[: len(order)]
        starts = np.flatnonzero(np.diff(sorted_place, prepend=-1))
        parts = list(zip(sorted_place[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]))
        own, scores = states[order], np.empty((len(order), weights.shape[2]), states.dtype)
        for c, start, end in parts:
            np.matmul(own[start:end], weights[c], out=scores[start:end])
        scores += self.p["word_bias"][sorted_place]
        inside, word_errors = _log_softmax(scores, slot[order], learning)
        found[order] += inside
        if not learning:
            return found, None
        gradients["classes"], gradients["class_bias"] = states.T @ errors, errors.sum(axis=0)
        gradients["words"], gradients["word_bias"] = np.zeros_like(weights), np.zeros_like(self.p["word_bias"])
        own_back = np.empty_like(own)
        for c, start, end in parts:
            part = word_errors[start:end]
            np.matmul(own[start:end].T, part, out=gradients["words"][c])
            np.matmul(part, weights[c].T, out=own_back[start:end])
            part.sum(axis=0, out=gradients["word_bias"][c])
        back = errors @ self.p["classes"].T
        back[order] += own_back
        return found, back

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole text; the state is carried from its first word to its last."""
        sums = np.zeros(len(texts))
        held, size = [], 0
        for numbers, state, words, target in self._read(texts):
            held.append((numbers, state[0], target))
            size += len(numbers)
            if size >= _SCORED_TOKENS:
                self._add(sums, held)
                held, size = [], 0
        if held:
            self._add(sums, held)
        return sums

    def _add(self, sums: np.ndarray, held: list[tuple]) -> None:
        numbers, states, words = (np.concatenate(part) for part in zip(*held))
        sums += np.bincount(numbers, self._predict(states, words)[0], len(sums))

    def _read(self, texts: list[np.ndarray]) -> Iterator[tuple]:
        """Read all texts in step, the longest ones first, so that those not yet at their end stay in front."""
        order = np.argsort([-len(text) for text in texts], kind="stable")
        lengths = np.array([len(texts[n]) for n in order])
        falling = -lengths
        flat = np.concatenate([texts[n] for n in order])
        starts = np.cumsum(lengths) - lengths
        state = np.zeros((len(texts), self.p["hidden"].shape[0]), np.float32)
        words = np.full(len(texts), END)
        for at, going in enumerate(np.searchsorted(falling, -np.arange(lengths[0])).tolist()):
            step = self._step(state[:going], words[:going])
            state, words = step[0], flat.take(starts[:going] + at)
            yield order[:going], step, step[2], words

    def train(self, texts: list[np.ndarray]) -> None:
        """Learn from whole texts by gradient descent, one update after each window.

        Texts of similar length are read together, so that few steps are taken for single texts.
        """
        texts = sorted(texts, key=len)
        groups = [texts[at : at + _TEXTS_AT_ONCE] for at in range(0, len(texts), _TEXTS_AT_ONCE)]
        for n in np.random.default_rng(5).permutation(len(groups)):
            window = []
            for numbers, step, _, target in self._read(groups[n]):
                window.append((step, target))
                limit = min(max(_WINDOW_TOKENS // len(numbers), _SHORTEST_WINDOW), _LONGEST_WINDOW)
                if len(window) >= limit:
                    self._update(*self.gradients(window))
                    window = []
            if window:
                self._update(*self.gradients(window))

    def gradients(self, window: list[tuple]) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """The gradient of a window's mean log probability by every parameter; its first state counts as given.

        For ``inputs`` it has only the rows of the words that were read, which are returned as well.
        """
        found: dict[str, np.ndarray] = {}
        after, before, _, keep, reset, carried, fresh = map(np.concatenate, zip(*(step for step, _ in window)))
        targets = np.concatenate([target for _, target in window])
        _, back = self._predict(after, targets, found)
        found["hidden"] = np.zeros_like(self.p["hidden"])
        # All that doesn't depend on later steps is worked out at once. Products keep their order, so that rounding doesn't change.
        not_keep, not_reset, slope, change = 1 - keep, 1 - reset, 1 - fresh**2, before - fresh
        size = back.shape[1]
        rows = np.empty((len(back), 3 * size), back.dtype)
        end, later = len(back), None
        for step, _ in reversed(window):
            at = slice(end - len(step[0]), end)
            error, by = back[at], rows[len(back) - end : len(back) - at.start]
            if later is not None:
                error[: len(later)] += later
            by_fresh = error * not_keep[at]
            by_fresh *= slope[at]
            by_keep = error * change[at]
            by_keep *= keep[at]
            by_keep *= not_keep[at]
            by_reset = by_fresh * carried[at]
            by_reset *= reset[at]
            by_reset *= not_reset[at]
            by[:, :size], by[:, size : 2 * size] = by_keep, by_reset
            np.multiply(by_fresh, reset[at], out=by[:, 2 * size :])
            found["hidden"] += before[at].T @ by
            later = by @ self.p["hidden"].T
            later += error * keep[at]
            by[:, 2 * size :] = by_fresh
            end = at.start
        # The last step's rows come first.
        words = np.concatenate([step[2] for step, _ in reversed(window)])
        words, found["inputs"] = _sum_by_word(words, rows)
        for values in found.values():
            values /= len(targets)
        return found, words

    def _update(self, gradients: dict[str, np.ndarray], words: np.ndarray) -> None:
        for name, gradient in gradients.items():
            at = words if name == "inputs" else slice(None)
            squares = self.squares[name][at]
            squares += gradient**2
            if name == "inputs":
                self.squares[name][at] = squares
            gradient *= LEARNING_RATE
            gradient /= np.sqrt(squares)
            self.p[name][at] += gradient


def _log_softmax(scores: np.ndarray, chosen: np.ndarray, errors: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of the chosen column of each row, and its gradient by the scores."""
    scores -= scores.max(axis=1, keepdims=True)
    rows = np.arange(len(scores))
    own = scores[rows, chosen]
    shares = np.exp(scores, out=scores)
    total = shares.sum(axis=1)
    found = own - np.log(total)
    if not errors:
        return found, None
    shares /= -total[:, None]
    shares[rows, chosen] += 1
    return found, shares


def _sum_by_word(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different word, and the sum of the rows of ``values`` that belong to it."""
    order = np.argsort(words, kind="stable")
    firsts = np.flatnonzero(np.diff(words[order], prepend=-1))
    return words[order][firsts], np.add.reduceat(values[order], firsts, axis=0)


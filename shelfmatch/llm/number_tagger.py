"""A linear-chain conditional random field that finds private numbers by their form and surroundings."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from shelfmatch.llm.private_examples import EXAMPLES

OTHER = "other"
_STEPS, _RATE, _PENALTY = 300, 0.2, 0.002
_MARK = re.compile(r"\[(\w+):([^\]]*)\]|(\S+)")
_FORBIDDEN = -1e4
# Words, padding included, that are tagged side by side, and places of a line scored at a time.
_WORDS_AT_ONCE, _PLACES_AT_ONCE = 1 << 16, 1 << 10


def shape(word: str) -> str:
    """Upper-case letters as X, others as x, digits as 9; the rest stays."""
    return "".join("9" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c for c in word)


def _features(words: Sequence[str], at: int) -> list[str]:
    """Features of one word: its shape, and the words and shapes around it."""
    own = shape(words[at].strip(".,;:!?\"'"))
    found = ["any", f"shape {own}", f"form {re.sub(r'(.)\1+', r'\1', own)}", f"digits {min(16, own.count('9'))}"]
    for step in (-3, -2, -1, 1, 2):
        near = words[at + step] if 0 <= at + step < len(words) else ""
        found.append(f"{step} {near.strip('.,;:').lower()}" if not any(map(str.isdigit, near)) else f"{step} {re.sub(r'(.)\1+', r'\1', shape(near))}")
    return found


class NumberTagger:
    """Tags words that hold digits with a kind or ``other``; words without digits are always ``other``."""

    def __init__(self, examples: Sequence[str] = EXAMPLES):
        lines = [[(w, kind or OTHER) for kind, marked, plain in _MARK.findall(line) for w in (marked or plain).split()] for line in examples]
        marked = [(kind, sum(map(str.isdigit, words))) for line in examples for kind, words, _ in _MARK.findall(line) if kind]
        # The fewest digits that a number of each kind has in the examples.
        self.fewest_digits = {kind: min(n for k, n in marked if k == kind) for kind, _ in marked}
        self.kinds = [OTHER, *sorted({kind for line in lines for _, kind in line} - {OTHER})]
        names = sorted({f for line in lines for i in range(len(line)) for f in _features([w for w, _ in line], i)})
        self._numbers = {name: i for i, name in enumerate(names)}
        self._weights = np.zeros((len(names) + 1, len(self.kinds)))
        self._steps = np.zeros((len(self.kinds), len(self.kinds)))
        self._train([[w for w, _ in line] for line in lines], [[self.kinds.index(kind) for _, kind in line] for line in lines])

    def _pad(self, lines: Sequence[Sequence[str]], start: int = 0, end: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers (lines, words, features), which words exist, and which may have a kind, from one place to another."""
        end = max(map(len, lines)) if end is None else end
        features = np.full((len(lines), end - start, 9), len(self._numbers))
        exists, open_ = np.zeros((2, len(lines), end - start), bool)
        for i, line in enumerate(lines):
            for j in range(start, min(end, len(line))):
                exists[i, j - start] = True
                open_[i, j - start] = any(map(str.isdigit, line[j]))
                features[i, j - start] = [self._numbers.get(f, len(self._numbers)) for f in _features(line, j)]
        return features, exists, open_

    def _emissions(self, features: np.ndarray, open_: np.ndarray) -> np.ndarray:
        scores = self._weights[features].sum(2)
        scores[~open_, 1:] = _FORBIDDEN
        return scores

    def _train(self, lines: list[list[str]], tags: list[list[int]]) -> None:
        """Full-batch gradient ascent on the penalised likelihood, with a step size for every weight."""
        features, exists, open_ = self._pad(lines)
        gold = np.zeros(exists.shape, int)
        for i, line in enumerate(tags):
            gold[i, : len(line)] = line
        one_hot = np.eye(len(self.kinds))[gold] * exists[..., None]
        pairs = exists[:, 1:, None, None]
        gold_steps = (one_hot[:, :-1, :, None] * one_hot[:, 1:, None, :] * pairs).sum((0, 1))
        seen_w, seen_s = np.full_like(self._weights, 1e-8), np.full_like(self._steps, 1e-8)
        for _ in range(_STEPS):
            scores = self._emissions(features, open_)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, scores.shape[1]):
                step = _log_sum(ahead[:, t - 1, :, None] + self._steps, 1) + scores[:, t]
                ahead[:, t] = np.where(exists[:, t, None], step, ahead[:, t - 1])
            for t in range(scores.shape[1] - 2, -1, -1):
                step = _log_sum(self._steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
                behind[:, t] = np.where(exists[:, t + 1, None], step, 0)
            whole = _log_sum(ahead[:, -1], 1)
            belief = np.exp(ahead + behind - whole[:, None, None]) * exists[..., None]
            joint = ahead[:, :-1, :, None] + self._steps + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None]
            up_w = np.zeros_like(self._weights)
            np.add.at(up_w, features, (one_hot - belief)[:, :, None, :])
            up_w[-1] = 0
            up_w -= _PENALTY * len(lines) * self._weights
            up_s = gold_steps - (np.exp(np.where(pairs, joint, -np.inf))).sum((0, 1)) - _PENALTY * len(lines) * self._steps
            seen_w += up_w**2
            seen_s += up_s**2
            self._weights += _RATE * up_w / np.sqrt(seen_w)
            self._steps += _RATE * up_s / np.sqrt(seen_s)

    def tag(self, lines: Sequence[Sequence[str]]) -> list[list[str]]:
        """The best kinds of all words.  Lines are whole, however long; those of like length are tagged together."""
        order = sorted(range(len(lines)), key=lambda i: len(lines[i]))
        found: list[list[str]] = [[] for _ in lines]
        while order:
            longest = len(lines[order[-1]])
            together = order[-max(1, _WORDS_AT_ONCE // max(longest, 1)) :]
            del order[-len(together) :]
            if longest:
                for i, kinds in zip(together, self._best_paths([lines[i] for i in together], longest), strict=True):
                    found[i] = kinds
        return found

    def _best_paths(self, lines: Sequence[Sequence[str]], longest: int) -> list[list[str]]:
        """One Viterbi pass; only the way back is kept for every place."""
        back = np.zeros((longest, len(lines), len(self.kinds)), np.uint8)
        best = None
        for start in range(0, longest, _PLACES_AT_ONCE):
            features, exists, open_ = self._pad(lines, start, min(start + _PLACES_AT_ONCE, longest))
            scores = self._emissions(features, open_)
            for t in range(scores.shape[1]):
                if best is None:
                    best = scores[:, 0]
                    continue
                reached = best[:, :, None] + self._steps
                back[start + t] = np.where(exists[:, t, None], reached.argmax(1), np.arange(len(self.kinds)))
                best = np.where(exists[:, t, None], reached.max(1) + scores[:, t], best)
        path = np.zeros((longest, len(lines)), np.uint8)
        path[-1] = best.argmax(1)
        for t in range(longest - 1, 0, -1):
            path[t - 1] = np.take_along_axis(back[t], path[t, :, None], 1)[:, 0]
        return [[self.kinds[k] for k in row[: len(line)]] for row, line in zip(path.T, lines, strict=True)]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)

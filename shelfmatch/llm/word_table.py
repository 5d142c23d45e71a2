"""Per-word results looked up for whole Arrow batches, computed once per distinct word.

Tokenizers that never join characters across white space give a text the
concatenated results of its words.  ``WordTable`` keeps the result of every word
it has seen, finds the words of a batch by hash, and calls the given function
only for new ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from shelfmatch.llm import words

# Words of a batch looked up at a time, new words computed at a time, and words kept before the table starts anew.
WORDS_AT_ONCE = 1 << 17
NEW_AT_ONCE = 1 << 12
MOST_WORDS = 1 << 19

_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True


def split_stops(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut one closing punctuation mark off every word where it follows an ASCII letter."""
    long = ends - starts > 1
    cut = np.zeros(len(starts), bool)
    cut[long] = _STOP[data[ends[long] - 1]] & _LETTER[data[ends[long] - 2]]
    marks = ends[cut] - 1
    return np.sort(np.concatenate([starts, marks])), np.sort(np.concatenate([ends, marks]))


class WordTable:
    """Integer arrays by word.

    ``encode`` gets distinct words as strings and returns one sequence of
    integers for each.  With ``stops_apart`` a closing mark such as the dot in
    ``end.`` counts as a word of its own, which suits tokenizers that always
    split there and leaves far fewer distinct words.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], dtype: type = np.uint32, stops_apart: bool = False):
        self._encode, self._dtype, self._stops_apart = encode, dtype, stops_apart
        self._clear()

    def _clear(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._slots = np.empty(0, np.int64)
        self._starts = np.zeros(1, np.int64)
        self._values = np.empty(0, self._dtype)

    def _add(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        values, lengths = [self._values], []
        for i in range(0, len(keys), NEW_AT_ONCE):
            spans = zip(starts[i : i + NEW_AT_ONCE].tolist(), ends[i : i + NEW_AT_ONCE].tolist(), strict=True)
            results = self._encode([data[s:e].tobytes().decode() for s, e in spans])
            lengths.append(np.fromiter(map(len, results), np.int64, len(results)))
            values.append(np.fromiter((v for r in results for v in r), self._dtype, int(lengths[-1].sum())))
        slots = len(self._starts) - 1 + np.arange(len(keys))
        at = np.searchsorted(self._keys, keys)
        self._keys, self._slots = np.insert(self._keys, at, keys), np.insert(self._slots, at, slots)
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(np.concatenate(lengths))])
        self._values = np.concatenate(values)

    def _lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the words in order, and the number of values of each."""
        hashes = words.hash_spans(data, starts, ends, fold_case=False)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) > MOST_WORDS:
            self._clear()
        at = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        new = self._keys[at] != keys if len(self._keys) else np.ones(len(keys), bool)
        if new.any():
            spans = first[new]
            self._add(keys[new], data, starts[spans], ends[spans])
        slots = self._slots[np.searchsorted(self._keys, keys)][inverse]
        begins, lengths = self._starts[slots], self._starts[slots + 1] - self._starts[slots]
        moved = np.cumsum(lengths) - lengths
        return self._values[np.repeat(begins - moved, lengths) + np.arange(int(lengths.sum()))], lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The values of all texts in one array, and the ``n + 1`` offsets of the texts in it."""
        data, offsets = words.text_buffer(texts)
        starts, ends, _ = words.word_bounds(data, offsets)
        if self._stops_apart:
            starts, ends = split_stops(data, starts, ends)
        parts = [self._lookup(data, starts[i : i + WORDS_AT_ONCE], ends[i : i + WORDS_AT_ONCE]) for i in range(0, len(starts), WORDS_AT_ONCE)]
        values = np.concatenate([p[0] for p in parts]) if parts else np.empty(0, self._dtype)
        before = np.concatenate([[0], np.cumsum(np.concatenate([p[1] for p in parts]))]) if parts else np.zeros(1, np.int64)
        return values, before[np.searchsorted(starts, offsets)]

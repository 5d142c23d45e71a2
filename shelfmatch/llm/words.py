"""Hashed words and word shingles of many texts at once, for Arrow batches.

A word is a run of bytes other than ASCII white space (``\\x20``, ``\\x09`` to
``\\x0D``); ASCII letters compare without case.  Words are hashed from the text
buffer of a whole batch with numpy, so no Python object is made for a word.
All hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the temporary arrays whatever a batch holds.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(codes + np.uint64(1))


_FOLDED, _EXACT = _byte_codes(True), _byte_codes(False)
_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_tables.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["up"][:n], _tables["down"][:n]


def small_batches(batches: Iterable[pa.RecordBatch], text: int = 1, most_bytes: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose text column holds few bytes; a longer text comes alone.

    ``text`` is the number of the column.  Arrays that grow with a batch's words stay small this way.
    """
    for batch in batches:
        _, offsets = text_buffer(batch.column(text))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``n + 1`` offsets of its texts; nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for every text the index of its first word (``n + 1`` values)."""
    filled = ~_SPACE[data]
    opens = filled.copy()
    opens[1:] &= ~filled[:-1]
    closes = filled.copy()
    closes[:-1] &= ~filled[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = filled[inner]
    closes[inner - 1] = filled[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are ascending and do not overlap."""
    codes = _FOLDED if fold_case else _EXACT
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + CHUNK_BYTES, "right")))
        part = data[low : ends[j - 1]]
        up, down = _powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[:-1], out=total[1:])
        first, last = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[last] - total[first]) * down[first]
        i = j
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, in order; a shorter text is one run; no words give none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of every text in turn."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(data, offsets)
    hashes = hash_spans(data, starts, ends)
    for i in range(len(texts)):
        yield hashes[first[i] : first[i + 1]]

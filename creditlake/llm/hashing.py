"""64-bit hashes of words and of word sequences, computed over whole Arrow batches with numpy.

A word's hash is a polynomial of its bytes, taken from one running sum over the text, so no Python
string is made for any word.  These functions run inside Python tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

U = np.uint64
#: Bytes whose hashes are computed at once: bounds memory for texts of any length.
CHUNK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole value."""
    x = (x ^ (x >> U(31))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(29))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(32))


class WordHasher:
    """Splits the texts of a batch into words at ASCII white space and hashes them, A-Z as a-z if ``fold``."""

    def __init__(self, fold: bool = True):
        self.fold = fold
        self.values = mix(np.arange(1, 257, dtype=U))
        if fold:
            self.values[65:91] = self.values[97:123]
        self.gap = np.zeros(256, dtype=bool)
        self.gap[[9, 10, 11, 12, 13, 32]] = True
        self._powers(CHUNK)

    def _powers(self, n: int) -> None:
        base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
        self.up = np.cumprod(np.full(n, base, dtype=U))
        self.down = np.cumprod(np.full(n, inverse, dtype=U))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the texts (NULL: none), start and end of every word, and each text's first word (and one past the last)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        if not len(data):
            return data, at[:0], at[:0], np.zeros(len(texts) + 1, dtype=np.int64)
        gap = self.gap[data]
        before, after = np.empty_like(gap), np.empty_like(gap)
        before[1:], after[:-1] = gap[:-1], gap[1:]
        full = at[1:] > at[:-1]
        before[at[:-1][full]] = True
        after[at[1:][full] - 1] = True
        starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
        return data, starts, ends, np.searchsorted(starts, at)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), dtype=U)
        i = 0
        while i < len(starts):
            k = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK, side="right")))
            first, last = starts[i], ends[k - 1]
            if last - first > len(self.up):
                self._powers(int(last - first))
            total = np.zeros(last - first + 1, dtype=U)
            np.cumsum(self.values[data[first:last]] * self.up[: last - first], out=total[1:])
            s = starts[i:k] - first
            out[i:k] = (total[ends[i:k] - first] - total[s]) * self.down[s]
            i = k
        return mix(out)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and each text's first word (and one past the last)."""
        data, starts, ends, first = self.spans(texts)
        return self.hashes(data, starts, ends), first


def sequences(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size, n = min(size, len(words)), len(words) - min(size, len(words)) + 1
    total = np.full(n, size, dtype=U)
    for k in range(size):
        total = total * U(0xC2B2AE3D27D4EB4F) + words[k : k + n]
    return mix(total)


def distinct_sequences(words: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words (see ``sequences``)."""
    runs = sequences(words, size) if len(words) >= size else words[:0]
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        found = np.sort(runs[a : b - size + 1] if b - a >= size else sequences(words[a:b], size))
        if len(found) > 1:
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        yield found


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``size`` bytes; a longer text comes alone."""
    for batch in batches:
        lengths = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), dtype=np.int64)
        ends = np.cumsum(lengths)
        i = 0
        while i < batch.num_rows:
            k = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + size, side="right")))
            yield batch.slice(i, k - i)
            i = k

"""Texts of an Arrow batch as numpy arrays, with hashes of any stretch of them.

All texts of a chunk lie one behind the other in one array, so every step below handles
them together. A polynomial hash over prefixes gives the hash of any stretch in two steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 2**64)
#: Bytes of text that are handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


POWERS: dict[int, np.ndarray] = {}  # by base, as long as a task has needed so far


def powers(base: int, size: int) -> np.ndarray:
    """The powers of ``base`` from 0 on, modulo 2^64."""
    if base not in POWERS or len(POWERS[base]) < size:
        table = np.full(max(1 << 20, 2 * size), base, np.uint64)
        table[0] = 1
        POWERS[base] = np.multiply.accumulate(table)
    return POWERS[base][:size]


class Hashes:
    """Hashes of stretches of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers(BASE, n), out=self.prefix[1:])
        self.back = powers(INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[end] - self.prefix[start]) * self.back[start])

    def each(self, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` symbols."""
        n = max(0, len(self.prefix) - size)
        return mixed((self.prefix[size:] - self.prefix[:n]) * self.back[:n])


def chunks(texts: pa.Array, at_once: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, offsets) of runs of rows; null texts are empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + at_once, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


BYTE_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64))
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])


def word_arrays(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, ...]:
    """Word starts, word ends (in bytes), word hashes, and the word offsets of the texts."""
    inside = np.concatenate(([False], ~SPACES[data], [False]))
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[borders] = inside[1:-1][borders]
    ends[borders - 1] = inside[1:-1][borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    symbols = (BYTE_SYMBOLS[LOWERED] if lower else BYTE_SYMBOLS)[data]
    return starts, ends, Hashes(symbols).of(starts, ends), np.searchsorted(starts, offsets)


def sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        keys, span = np.minimum(keys[:-span], keys[span:]), 2 * span
    return np.minimum(keys[: len(keys) - (width - span)], keys[width - span :]) if span < width else keys


def anchored_runs(hashes: Hashes, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """All windows of ``window`` symbols, in runs that share their lowest-hashed ``gram``.

    Equal windows have the same lowest gram at the same place. So two windows can only be equal
    when their runs agree in ``anchor``, the hash of that gram; and runs that agree in ``whole``,
    the hash of all their symbols, consist of equal windows.

    Returns text number, first window (from the text's start), number of windows, anchor, whole.
    """
    n = len(hashes.prefix) - 1
    inside = np.zeros(n + 1, np.int64)
    long = np.flatnonzero(np.diff(offsets) >= window)
    if not len(long):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    inside[offsets[long]] += 1
    inside[offsets[long + 1] - window + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside))
    grams = hashes.each(gram)
    place = np.uint64((1 << 28) - 1)
    if n > place:
        raise ValueError("a text of over 268 million symbols")
    keys = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    lowest = (sliding_min(keys, window - gram + 1)[starts] & place).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(lowest) != 0) | (np.diff(starts) != 1))))
    sizes = np.diff(np.append(new, len(starts)))
    first = starts[new]
    text = np.searchsorted(offsets, first, side="right") - 1
    return text, first - offsets[text], sizes, grams[lowest[new]], hashes.of(first, first + sizes - 1 + window)

"""Simple-8b: unsigned integers packed into 64-bit words.

The top 4 bits of a word select how many values it holds and their width; the
other 60 bits hold the values, the first in the lowest bits.  Selector 0 marks
an escape: its 60 bits are an index into a list of values too wide to pack.
Every block of ``BLOCK`` values starts a new word, and the offset of each
block's first word is kept, so blocks decode independently and all at once.
"""

from __future__ import annotations

import numpy as np

#: Values of a word and bits of each, by selector.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.uint64)
BLOCK = 512


def _selectors(values: np.ndarray) -> np.ndarray:
    """For every position, the selector of the fullest word that could start there."""
    n, longest = len(values), int(COUNTS.max())
    # Bits of each value, in rows of one block; zeros behind a block's end fit any word.
    bits = np.zeros((-(-n // BLOCK), BLOCK + longest), dtype=np.uint8)
    flat = np.zeros(len(bits) * BLOCK, dtype=np.uint8)
    for width in np.unique(WIDTHS):
        flat[:n] += values >= np.uint64(1) << width
    bits[:, :BLOCK] = flat.reshape(-1, BLOCK)
    needed = np.searchsorted(np.unique(WIDTHS), WIDTHS)  # a selector's width as such a step
    spans = {1: bits}  # the largest of the next 1, 2, 4, ... values
    while 2 * max(spans) <= longest:
        size, last = max(spans), spans[max(spans)]
        spans[2 * size] = last.copy()
        np.maximum(last[:, :-size], last[:, size:], out=spans[2 * size][:, :-size])
    chosen = np.zeros((len(bits), BLOCK), dtype=np.uint8)
    for selector in range(len(COUNTS) - 1, 0, -1):
        count = int(COUNTS[selector])
        size = 1 << count.bit_length() - 1
        most = np.maximum(spans[size][:, :BLOCK], spans[size][:, count - size:count - size + BLOCK])
        chosen[most <= needed[selector]] = selector
    return chosen.reshape(-1)[:n]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of every block, and the values too wide to pack."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return values, np.zeros(0, dtype=np.int64), values
    chosen = _selectors(values)
    step = COUNTS[chosen]
    at = np.arange(0, n, BLOCK)
    end = np.minimum(at + BLOCK, n)
    starts_word = np.zeros(n, dtype=bool)
    while len(at):  # one word of every unfinished block at a time
        starts_word[at] = True
        at = at + step[at]
        at, end = at[at < end], end[at < end]
    first = np.flatnonzero(starts_word)
    selector = chosen[first]
    wide = values[first[selector == 0]]
    payload = values.copy()
    payload[first[selector == 0]] = np.arange(len(wide), dtype=np.uint64)
    word = np.cumsum(starts_word) - 1
    slot = (np.arange(n) - first[word]).astype(np.uint64)
    words = np.bitwise_or.reduceat(payload << slot * WIDTHS[selector][word], first)
    return words | selector.astype(np.uint64) << np.uint64(60), word[::BLOCK], wide


def decode(words: np.ndarray, offsets: np.ndarray, wide: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`encode` packed."""
    if not n:
        return np.zeros(0, dtype=np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    # The last word of a block may hold fewer values than it has room for.
    sizes = np.full(len(offsets), BLOCK)
    sizes[-1] = n - BLOCK * (len(offsets) - 1)
    last = np.append(offsets[1:], len(words)) - 1
    counts[last] -= np.add.reduceat(counts, offsets) - sizes
    word = np.repeat(np.arange(len(words)), counts)
    slot = (np.arange(n) - (np.cumsum(counts) - counts)[word]).astype(np.uint64)
    width = WIDTHS[selector][word]
    values = words[word] >> slot * width & (np.uint64(1) << width) - np.uint64(1)
    if len(wide):
        escaped = selector[word] == 0
        values[escaped] = wide[values[escaped].astype(np.int64)]
    return values

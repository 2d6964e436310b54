"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are what stands between ASCII white space. A word's hash is a sum over its
bytes, each value times a power of an odd number that depends on the place in the
word, mixed at the end; nothing is done word by word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once.
BLOCK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)
VALUES[SPACE] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


POWERS, INVERSES = _powers(BASE, BLOCK), _powers(INVERSE, BLOCK)


def hash_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` begins, and its hash; a word also ends at each of ``breaks``."""
    word = ~SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    breaks = breaks[breaks < len(data)]
    begins[breaks] = word[breaks]
    at = np.flatnonzero(begins)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    powers, inverses = POWERS, INVERSES
    if len(data) > BLOCK:
        powers, inverses = _powers(BASE, len(data)), _powers(INVERSE, len(data))
    sums = np.add.reduceat(VALUES[data] * powers[:len(data)], at)
    return at, mixed(sums * inverses[at])


def _hash_long(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``hash_words`` of one long text, in pieces that end at white space."""
    at, hashes, begin = [], [], 0
    while begin < len(data):
        end = min(begin + BLOCK, len(data))
        if end < len(data):
            spaces = np.flatnonzero(SPACE[data[begin:end]])
            while not len(spaces) and end < len(data):  # a word longer than a block
                end = min(end + BLOCK, len(data))
                spaces = np.flatnonzero(SPACE[data[begin:end]])
            if len(spaces) and end < len(data):
                end = begin + int(spaces[-1]) + 1
        places, found = hash_words(data[begin:end], np.zeros(1, np.int64))
        at.append(places + begin)
        hashes.append(found)
        begin = end
    return np.concatenate(at), np.concatenate(hashes)


def word_blocks(texts: pa.Array, lower: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts after the other: their bytes, where each text begins and the last one ends, words' begins, hashes.

    Null counts as empty. ``lower`` changes A to Z to a to z first.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        part = data[offsets[row]:offsets[end]]
        part = LOWER[part] if lower else part
        bounds = offsets[row:end + 1] - offsets[row]
        yield part, bounds, *(hash_words(part, bounds[:-1]) if len(part) <= BLOCK else _hash_long(part))
        row = end

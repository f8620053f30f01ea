"""Word and shingle hashes of whole Arrow batches, computed with numpy on the UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes of text, so that work arrays stay small; a longer text is a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in turn, and each text's number of words.

    Words are separated by ASCII white space. The hash is a polynomial in the word's
    bytes: a sum over bytes times powers, shifted back by the power of the word's start.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    joined = b"\n".join(lowered.to_pylist()) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    text_ends = np.cumsum(pc.binary_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    space = SPACE[data]
    inside = ~space
    starts = np.flatnonzero(inside & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    powers = np.full(len(data), BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers * inside
    sums = np.add.reduceat(terms, starts)
    inverse = np.full(int(starts[-1]) + 1, pow(int(BASE), -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return mixed(sums * inverse[starts]), counts


def shingle_hashes(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `words` words, text by text, and each text's number of runs.

    A text of fewer words has one run, all its words; a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    runs = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    first_word = np.repeat(np.cumsum(counts) - counts, runs)
    place = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    start = first_word + place
    length = np.repeat(np.minimum(counts, words), runs)
    out = np.zeros(len(start), np.uint64)
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    for i in range(words):
        out = np.where(i < length, mixed(out * BASE + padded[start + i] + np.uint64(i + 1)), out)
    return out, runs

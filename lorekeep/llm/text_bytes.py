"""Vectorised word and shingle hashes over batches of texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hashing takes tens of bytes of memory for each byte of a block.
BLOCK_BYTES = 1 << 18

_random = np.random.default_rng(20240229)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 2**64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES[SPACE] = 0
# The same values with A-Z hashed like a-z.
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known_powers: dict[np.uint64, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for the next call."""
    if len(_known_powers.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _known_powers[base] = np.cumprod(steps)
    return _known_powers[base][:n]


class Texts(NamedTuple):
    """Consecutive texts as UTF-8 bytes; text i is ``data[starts[i]:starts[i + 1]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray


def text_blocks(column: pa.Array) -> Iterator[Texts]:
    """The texts of a column in blocks of about ``BLOCK_BYTES`` (null: empty).

    Only a single longer text makes a longer block.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, side="right")) - 1)
        yield Texts(at, whole[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


class Words(NamedTuple):
    """Hashes of the words of some texts; those of text i are ``hashes[starts[i]:starts[i + 1]]``."""

    hashes: np.ndarray
    starts: np.ndarray


def word_hashes(texts: Texts, fold_case: bool = False) -> Words:
    """A 64-bit hash of each word: a run of anything but ASCII white space."""
    data, starts = texts.data, texts.starts
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = inside[edges]
    begins = np.flatnonzero(begins)
    if not len(begins):
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    values = (_FOLDED if fold_case else _BYTES)[data] * powers(_STEP, len(data))
    sums = np.add.reduceat(values, begins) * powers(_STEP_BACK, len(data))[begins]
    return Words(mixed(sums), np.searchsorted(begins, starts))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each text's start among them.

    A text with fewer words has one shingle: the whole sequence.  One without
    words has none.
    """
    hashes, starts = words
    counts = np.diff(starts)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_starts = np.concatenate([[0], np.cumsum(n)])
    if not out_starts[-1]:
        return np.zeros(0, np.uint64), out_starts
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    factors = powers(_STEP, size + 1)[1:]
    rolled = sum(padded[k : k + len(hashes)] * factors[k] for k in range(size))
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[starts[i] : starts[i + 1]]
        rolled[starts[i]] = np.sum(own * factors[: len(own)], dtype=np.uint64)
    keep = np.arange(out_starts[-1]) - np.repeat(out_starts[:-1] - starts[:-1], n)
    return mixed(rolled[keep]), out_starts

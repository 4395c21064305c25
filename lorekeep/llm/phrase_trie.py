"""A HAT-trie of word runs: hash containers under a shallow trie of word ids."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BURST = 65_536  # entries that make a container burst
MOST_ENTRIES = 2_000_000  # entries held before subtrees are spilled
STEP = 500_000  # words counted at a time

END = b"."  # the mark between two pieces of text, which no run crosses; its id is 0
_BITS = 21
_THIRD = (1 << _BITS) - 1


class Container:
    """Counts of the runs from ``start`` up to the next container, folded by hash."""

    def __init__(self, start: int, keys: np.ndarray, counts: np.ndarray):
        self.start, self._keys, self._counts = start, keys, counts
        self._fresh: list[np.ndarray] = []
        self._unfolded = 0

    def __len__(self) -> int:
        return len(self._keys) + self._unfolded

    def __lt__(self, other: Container) -> bool:
        return self.start < other.start

    def add(self, keys: np.ndarray) -> None:
        self._fresh.append(keys)
        self._unfolded += len(keys)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys and their counts."""
        if self._fresh:
            counts = np.concatenate([self._counts, np.ones(self._unfolded, np.int64)])
            rows = pa.table({"key": np.concatenate([self._keys, *self._fresh]), "n": counts})
            rows = rows.group_by("key", use_threads=False).aggregate([("n", "sum")])
            self._keys, self._counts = rows["key"].to_numpy(), rows["n_sum"].to_numpy()
            self._fresh, self._unfolded = [], 0
        return self._keys, self._counts

    def burst(self) -> Container | None:
        """Split between two first words or, below a single one, between two second words.

        The upper part leaves as a new container; None if all runs share both.
        """
        keys, counts = self.entries()
        middle = int(np.partition(keys, len(keys) // 2)[len(keys) // 2])
        for level in (2 * _BITS, _BITS):
            word = middle >> level
            for start in (word << level, (word + 1) << level):
                above = keys >= start
                if above.any() and not above.all():
                    self._keys, self._counts = keys[~above], counts[~above]
                    return Container(start, keys[above], counts[above])
        return None


class PhraseTrie:
    """How often each run of up to three words occurs, in bounded memory.

    Every word that has a follower adds one entry: itself, the next word and
    the one after, or no word where the piece ends.  A run of two words occurs
    as often as all entries that begin with it.  Entries lie in containers,
    each for a range of first words.  One that grows beyond ``BURST`` entries
    bursts in two, down to ranges of second words.  Once the trie is full, its
    largest subtrees leave it whole, as sorted runs.
    """

    def __init__(self, most_entries: int = MOST_ENTRIES, burst: int = BURST, step: int = STEP):
        self._most, self._burst, self._step = most_entries, burst, step
        self._clear()

    def _clear(self) -> None:
        none = np.zeros(0, np.int64)
        self._ids = {END: 0}
        self._singles = np.zeros(1, np.int64)
        self._containers = [Container(0, none, none)]

    def __len__(self) -> int:
        return sum(map(len, self._containers))

    def add(self, words: pa.Array) -> Iterator[pa.Table]:
        """Count the runs of consecutive words (binary), whose pieces end in ``END``; yields what was spilled."""
        for at in range(0, len(words), self._step):
            # Steps overlap by the two words that a run looks ahead.
            part = words.slice(at, self._step + 2).dictionary_encode()
            if len(self._ids) + len(part.dictionary) > _THIRD:
                yield from self.rest()
            known = self._ids
            new = np.array([known.setdefault(w, len(known)) for w in part.dictionary.to_pylist()], np.int64)
            ids = np.concatenate([new[part.indices.to_numpy()], [0, 0]])
            own = ids[: min(self._step, len(part))]
            singles = np.bincount(own, minlength=len(known))
            singles[: len(self._singles)] += self._singles
            self._singles = singles
            second, third = ids[1 : len(own) + 1], ids[2 : len(own) + 2]
            keys = (own << 2 * _BITS | second << _BITS | third)[(own > 0) & (second > 0)]
            self._insert(keys)
            if len(self) > self._most:
                yield self._run(self._largest())

    def _insert(self, keys: np.ndarray) -> None:
        starts = np.array([c.start for c in self._containers])
        place = np.searchsorted(starts, keys, side="right") - 1
        keys = keys[np.argsort(place.astype(np.uint16), kind="stable")]
        ends = np.cumsum(np.bincount(place, minlength=len(starts)))
        for container, own in zip(list(self._containers), np.split(keys, ends[:-1])):
            if len(own):
                container.add(own)
            grown = [container]
            while grown:
                full = grown.pop()
                if len(full) > self._burst and len(full.entries()[0]) > self._burst and (upper := full.burst()):
                    insort(self._containers, upper)
                    grown += [full, upper]

    def _largest(self) -> list[Container]:
        """The largest containers that together hold half of all entries, which leave the trie."""
        left, largest = len(self), []
        for container in sorted(self._containers, key=len, reverse=True):
            if left <= self._most // 2:
                break
            largest.append(container)
            left -= len(container)
        none = np.zeros(0, np.int64)
        gone = {c.start for c in largest}
        self._containers = [Container(c.start, none, none) if c.start in gone else c for c in self._containers]
        return sorted(largest)

    def _run(self, containers: list[Container]) -> pa.Table:
        """(pair, third, n) of whole subtrees, sorted by word ids."""
        parts = []
        for keys, counts in (c.entries() for c in containers):
            order = np.argsort(keys)
            parts.append((keys[order], counts[order]))
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        words = self._words()
        first, second, third = (words.take(pa.array(ids)) for ids in (keys >> 2 * _BITS, keys >> _BITS & _THIRD, keys & _THIRD))
        return pa.table({"pair": pc.binary_join_element_wise(first, second, " "), "third": third, "n": counts})

    def _words(self) -> pa.Array:
        return pa.array([b"", *list(self._ids)[1:]], pa.binary()).cast(pa.string())

    def rest(self) -> Iterator[pa.Table]:
        """Everything still held, and the counts of single words (as ``pair``, no third); empties the trie."""
        yield self._run(self._containers)
        words = self._words()[1:]
        yield pa.table({"pair": words, "third": pa.array([""] * len(words), pa.string()), "n": self._singles[1:]})
        self._clear()

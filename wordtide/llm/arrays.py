"""Small numpy building blocks for working on many texts at once inside a task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class RaggedArray(NamedTuple):
    """Rows of any lengths in one array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """Each row as a view."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in that order; a row may be named more than once."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], sizes)],
            sizes_to_offsets(sizes),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Add up ``values``, which are laid out like this one's, row by row."""
        filled = self.sizes > 0
        totals = np.zeros((len(filled), *values.shape[1:]), values.dtype)
        totals[filled] = np.add.reduceat(values, self.offsets[:-1][filled])
        return totals

    def runs(self, keys: np.ndarray) -> RaggedArray:
        """For each row, the places at which a run of equal ``keys`` starts."""
        first = run_start_mask(keys)
        first[self.offsets[:-1][self.sizes > 0]] = True
        starts = np.flatnonzero(first)
        return RaggedArray(starts, np.searchsorted(starts, self.offsets))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where rows of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values

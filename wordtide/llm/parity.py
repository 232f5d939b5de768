"""Parity sketches of shingle sets, used for candidate generation and filtering in the Jaccard join.

Each shingle is XOR-ed into the sketch position selected by its hash. Shingles shared by two sets
cancel out, so the Hamming distance between their sketches is a lower bound on the size of their
symmetric difference. The join uses two position widths:

* 64-bit *blocks*, which are selective enough to be join keys. Of any ``max_diff + 1`` blocks, a set
  shares at least one with every set that differs from it in at most ``max_diff`` shingles
  (pigeonhole principle).
* Single *bits*, which are compact enough to filter a candidate pair in a few instructions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import ceil, log2
from typing import NamedTuple

import numpy as np

from wordtide.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges, mix64

# Size band b holds the pairs whose larger set has up to 2 ** BAND_BITS[b] shingles.
BAND_BITS = np.arange(7, 48, 2)
BITS_PER_SHINGLE = 8


class BlockSketches(NamedTuple):
    """One sketch per set for each size band in which the set can have a match."""

    owner: np.ndarray
    band: np.ndarray
    blocks: RaggedArray
    # The number of blocks each sketch can omit from the join without missing a match.
    spare: np.ndarray


def max_symmetric_difference(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum symmetric difference of two similar sets, given their combined size."""
    ratio = (1 - threshold) / (1 + threshold)
    return total_size * ratio.numerator // ratio.denominator


def build_block_sketches(sets: RaggedArray, threshold: Fraction) -> BlockSketches:
    """Build block sketches of sorted sets, omitting empty blocks because unrelated sets share them.

    Similar sets can match solely on empty blocks only if neither has more non-empty blocks than its
    maximum symmetric difference. These rare sketches get a sentinel block that is constant within
    their band.
    """
    band_limits = 1 << BAND_BITS
    max_match_size = sets.sizes * threshold.denominator // threshold.numerator
    first_band, last_band = np.searchsorted(band_limits, [sets.sizes, max_match_size])
    n_bands = np.where(sets.sizes > 0, last_band - first_band + 1, 0)
    set_index = np.repeat(np.arange(len(n_bands)), n_bands)
    band = concat_ranges(first_band, n_bands)
    banded_sets = sets.take(set_index)
    band_match_size = np.minimum(max_match_size[set_index], band_limits[band])
    max_diff = max_symmetric_difference(banded_sets.sizes + band_match_size, threshold)

    # A band's block count is at least 1.5 times its largest max_diff. A shingle's leading bits
    # select its block, so the shingles in each block are contiguous.
    blocks_per_shingle = max(0.5, 3 * (1 - threshold) / (1 + threshold))
    shift = (64 - BAND_BITS[band] - ceil(log2(blocks_per_shingle))).astype(np.uint8)
    block_starts = banded_sets.runs(
        banded_sets.values >> np.repeat(shift, banded_sets.sizes)
    )
    blocks = np.bitwise_xor.reduceat(banded_sets.values, block_starts.values)

    needs_sentinel = block_starts.sizes <= max_diff
    blocks = np.insert(blocks, block_starts.offsets[1:][needs_sentinel], 0)
    sizes = block_starts.sizes + needs_sentinel
    blocks = mix64(blocks + np.repeat(band.astype(np.uint8), sizes))
    n_skippable = np.maximum(sizes - max_diff - 1, 0)
    return BlockSketches(
        set_index, band, RaggedArray(blocks, sizes_to_offsets(sizes)), n_skippable
    )


def build_bit_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of 64-bit words per set, with each shingle toggling one bit."""
    shingles = np.concatenate(sets)
    width = 1 + BITS_PER_SHINGLE * len(shingles) // (64 * len(sets))
    row_starts = np.repeat(
        np.arange(len(sets)) * width, [len(shingle_set) for shingle_set in sets]
    )
    word_indices = row_starts + ((shingles >> 6) % width).view(np.int64)
    words = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (shingles & 63))
    return words.reshape(len(sets), width)


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    n_probes: int,
    threshold: Fraction,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(i, j, jaccard)`` for similar pairs, using the first ``n_probes`` sets as probes.

    Probes are compared with each other only if all sets are probes.

    If given, ``components`` holds each set's connected component label and is updated in place.
    Only pairs that merge two components are then yielded, so there are fewer pairs than sets.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    sketches = build_bit_sketches(sets)
    for probe in range(n_probes):
        candidates = np.arange(
            probe + 1 if n_probes == len(sets) else n_probes, len(sets)
        )
        if components is not None:
            candidates = candidates[components[candidates] != components[probe]]
        if not len(candidates):
            continue
        distance = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = distance <= max_symmetric_difference(
            sizes[candidates] + sizes[probe], threshold
        )
        for candidate in candidates[within_bound].tolist():
            if components is not None and components[candidate] == components[probe]:
                continue
            intersection_size = len(
                np.intersect1d(sets[probe], sets[candidate], assume_unique=True)
            )
            union_size = len(sets[probe]) + len(sets[candidate]) - intersection_size
            if (
                intersection_size * threshold.denominator
                >= union_size * threshold.numerator
            ):
                yield probe, candidate, intersection_size / union_size
                if components is not None:
                    components[components == components[candidate]] = components[probe]

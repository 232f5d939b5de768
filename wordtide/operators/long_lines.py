"""The part of `cooccurrence` that runs inside a task: pair up short lines, and add long ones."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from wordtide.operators.pair_tiles import (
    CountsById,
    sum_by_key,
    coalesce_batches,
    pack_pairs,
    decode_pair_keys,
    encode_pair_keys,
    unpack_pairs,
)

# Travel with the job, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_COLUMNS = ["word_id", "partner_id", "word_lines", "partner_lines", "shared_lines"]
PAIRS_AT_ONCE = 1 << 21
LINE_BATCH_BYTES = 1 << 24

# A test of (shared lines, lines of one word, lines of the other), written with plain operators so
# that it works on arrays and on columns. Sharing more lines must never fail it, and no partner may
# do better than one that is in the shared lines alone.
PairPredicate = Callable[[Any, Any, Any], Any]


def short_line_pairs(
    sets: Iterator[pa.RecordBatch],
    line_counts: CountsById,
    blocks: int,
    passes: PairPredicate,
) -> Iterator[pa.RecordBatch]:
    """The pairs in ``(members, copies)`` rows that may pass, rarer word first, packed by tile."""
    for some in coalesce_batches(sets, LINE_BATCH_BYTES):
        ids = pc.list_flatten(some["members"]).to_numpy()
        line = pc.list_parent_indices(some["members"]).to_numpy()
        places = np.arange(len(ids))
        copies = some["copies"].to_numpy()[line]
        later = np.cumsum(np.bincount(line))[line] - places - 1
        lines, _ = line_counts.of(ids)
        for chunk in _split_into_chunks(later, places):
            member, partner = _expand_ranges(chunk + 1, later[chunk])
            word = chunk[member]
            word_lines = lines[word]
            able = passes(word_lines, word_lines, lines[partner])
            word, partner = word[able], partner[able]
            yield pack_pairs(
                encode_pair_keys(ids[word], ids[partner]), copies[word], blocks
            )


def count_tile(
    rows: pa.Table,
    line_counts: CountsById,
    blocks: int,
    passes: PairPredicate,
    best: int | None,
    is_whole: bool,
) -> Iterator[pa.RecordBatch]:
    """The pairs of one tile, rarer word first, with the long lines added to their shared lines.

    ``rows`` are the packed pairs that short lines gave, and the ``members`` that long lines have in
    the tile's ``low`` and ``high`` block. If the tile ``is_whole``, only pairs that pass are
    returned, and with ``best`` only those that may be among that many of one of their words by
    Jaccard overlap.
    """
    tile = _Tile(rows, line_counts, blocks, passes)
    contest = _TopKScores(len(tile.ids), best) if best and is_whole else None
    for pairs, shared in tile.pairs():
        wanted = passes(shared, *tile.lines[pairs]) if is_whole else shared > 0
        pairs, shared = pairs[:, wanted], shared[wanted]
        if contest:
            wanted = contest.admits(
                pairs, shared / (tile.lines[pairs].sum(axis=0) - shared)
            )
            pairs, shared = pairs[:, wanted], shared[wanted]
        yield pa.record_batch(
            [*tile.ids[pairs], *tile.lines[pairs], shared], PAIR_COLUMNS
        )


class _TopKScores:
    """The ``k`` highest scores of each word so far, each packed below the word's number."""

    def __init__(self, n_words: int, k: int) -> None:
        self._k = k
        self._highest = np.empty(0, np.int64)
        self._beaten = np.zeros(n_words, np.int64)

    def admits(self, pairs: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Enter pairs; tell which are not yet known to be outside the best of both their words."""
        # The bits of positive floats are in the order of their values.
        entries = pairs << 32 | scores.astype(np.float32).view(np.int32)
        ranked = np.sort(
            np.append(self._highest, entries[entries >= self._beaten[pairs]])
        )
        beaten = np.flatnonzero(ranked[: -self._k] >> 32 == ranked[self._k :] >> 32)
        np.maximum.at(self._beaten, ranked[beaten] >> 32, ranked[beaten])
        self._highest = np.delete(ranked, beaten)
        return (entries >= self._beaten[pairs]).any(axis=0)


class _Tile:
    """Flat arrays with one entry per member of a long line. Words are numbered, rarest first."""

    def __init__(
        self,
        rows: pa.Table,
        line_counts: CountsById,
        blocks: int,
        passes: PairPredicate,
    ) -> None:
        low, high, piece = (rows[name][0].as_py() for name in ("low", "high", "slice"))

        def numbers(ids: np.ndarray) -> np.ndarray:
            turn = ids // blocks
            return 2 * turn + (ids - turn * blocks != low)

        parts = rows.select(["set_id", "copies", "members"]).filter(
            pc.is_valid(rows["members"])
        )
        members = parts["members"].combine_chunks()
        part = pc.list_parent_indices(members).to_numpy()
        self._words = numbers(members.flatten().to_numpy())
        self._sets = np.unique(parts["set_id"].to_numpy(), return_inverse=True)[1][part]
        self._copies = parts["copies"].to_numpy()[part]
        self._is_low, self._is_high = self._words % 2 == 0, self._words % 2 == (
            low != high
        )

        keys, short_lines = unpack_pairs(rows)
        pairs = numbers(decode_pair_keys(keys))
        words = np.arange(max(pairs.max(initial=0), self._words.max(initial=0)) + 1)
        self.ids = words // 2 * blocks + np.where(words % 2, high, low)
        self.lines, long_lines = line_counts.of(self.ids)
        # A word is able if it is in enough long lines for a pair to pass by those alone.
        self._is_able = passes(long_lines, self.lines, long_lines)
        possible = passes(
            short_lines + np.minimum(*long_lines[pairs]), *self.lines[pairs]
        )
        self._pairs = pairs.compress(possible, axis=1)
        self._short_lines = short_lines[possible] * (piece == 0)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The pairs that only long lines hold, then those of short lines, with their lines."""
        known = np.append(encode_pair_keys(*self._pairs), np.iinfo(np.int64).max)
        shared = self._short_lines + self._looked_up()
        for keys, in_long in self._able_pairs():
            places = np.searchsorted(known, keys)
            is_known = known[places] == keys
            shared[places[is_known]] += in_long[is_known]
            yield decode_pair_keys(keys[~is_known]), in_long[~is_known]
        yield self._pairs, shared

    def _looked_up(self) -> np.ndarray:
        """The long lines of those pairs of short lines whose words are not both able.

        Each long line of the word that has fewer of them is asked for the other word.
        """
        n_sets = self._sets.max(initial=0) + 1
        held = self._words * n_sets + self._sets
        order = np.argsort(held)
        held, copies = held[order], self._copies[order]
        starts = np.searchsorted(held, np.arange(len(self.ids) + 1) * n_sets)
        reach = np.diff(starts)
        in_long = np.zeros_like(self._short_lines)
        are_held, are_able = (
            flags[self._pairs].all(0) for flags in (reach > 0, self._is_able)
        )
        wanted = np.flatnonzero(are_held & ~are_able)
        pairs = self._pairs.take(wanted, axis=1)
        words, partners = np.where(np.less_equal(*reach[pairs]), pairs, pairs[::-1])
        for some in _split_into_chunks(reach[words], np.arange(len(words))):
            pair, entry = _expand_ranges(starts[words[some]], reach[words[some]])
            asked = partners[some][pair] * n_sets + held[entry] % n_sets
            is_held = held.take(np.searchsorted(held, asked), mode="clip") == asked
            in_long[wanted[some]] = np.bincount(
                pair, copies[entry] * is_held, len(some)
            )
        return in_long

    def _able_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The keys of all pairs of able words in the long lines, and how many lines hold them."""
        able = self._is_able[self._words]
        n_words = len(self.ids)
        right = np.sort((self._sets * n_words + self._words)[able & self._is_high])
        left = np.flatnonzero(able & self._is_low)
        left = left[np.argsort(self._words[left])]
        words = self._words[left]
        sets = self._sets[left]
        copies = self._copies[left]
        # Within one block, a word is paired only with those after it.
        starts = np.searchsorted(
            right, sets * n_words + (words + 1) * self._is_high[left]
        )
        sizes = np.searchsorted(right, (sets + 1) * n_words) - starts
        partners = right % n_words
        for some in _split_into_chunks(sizes, words):
            member, entry = _expand_ranges(starts[some], sizes[some])
            ends = words[some][member], partners[entry]
            yield sum_by_key(
                encode_pair_keys(np.minimum(*ends), np.maximum(*ends)),
                copies[some][member],
            )


def _split_into_chunks(sizes: np.ndarray, groups: np.ndarray) -> list[np.ndarray]:
    """Runs of places whose ``sizes`` are small together. The sorted ``groups`` stay whole."""
    before = (np.cumsum(sizes) - sizes)[np.searchsorted(groups, groups)]
    return np.split(
        np.arange(len(sizes)), np.flatnonzero(np.diff(before // PAIRS_AT_ONCE)) + 1
    )


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``(i, place)`` for every place from ``starts[i]`` on, ``sizes[i]`` of them."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner]

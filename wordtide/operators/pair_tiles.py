"""Count word pairs in tiles, without materializing a row per pair.

Each word has an integer id, and its block is that id modulo the block count. A pair's tile is
identified by its two words' blocks. Each task pre-aggregates millions of pairs at a time and emits
one row per tile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wordtide.operators.joins import Lookup
from wordtide.operators.ranking import number_rows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_PAIRS_SCHEMA = "low INT, high INT, keys BINARY, counts BINARY"
# A pair key stores the second word's id in this many low bits, and the first word's id above them.
ID_BITS = 32


class CountsById(NamedTuple):
    """Run-length encoded lookup from word id to the counts that the ids are ordered by."""

    first_ids: np.ndarray
    counts: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the counts for the given word ``ids``, with one row per count column."""
        return self.counts[:, np.searchsorted(self.first_ids, ids, side="right") - 1]


def assign_word_ids(
    words: DataFrame, count_cols: Sequence[str], weight_col: str
) -> tuple[Lookup, CountsById]:
    """Assign each word a consecutive 0-based ``id``, ordered by ``count_cols``."""
    ranked = number_rows(words, [], [*count_cols, "word"])
    word_ids = Lookup.of(
        ranked.withColumn("id", col("rank") - 1).drop("rank"), ["word"], weight_col
    )
    runs = (
        word_ids.table.groupBy(*count_cols)
        .agg(F.min("id").alias("id"))
        .toArrow()
        .sort_by("id")
    )
    values = np.stack([runs[name].to_numpy() for name in count_cols])
    return word_ids, CountsById(runs["id"].to_numpy(), values)


def encode_pair_keys(first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
    """Encode each pair of ids as a single integer key that preserves sort order."""
    return first_ids << ID_BITS | second_ids


def decode_pair_keys(keys: np.ndarray) -> np.ndarray:
    """Decode keys from `encode_pair_keys` into their first and second ids."""
    return np.stack([keys >> ID_BITS, keys & (1 << ID_BITS) - 1])


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct ``keys`` and their summed ``counts``. Fastest if most counts are 1."""
    distinct_keys, sums = np.unique(keys, return_counts=True)
    non_unit_idx = np.flatnonzero(counts != 1)
    np.add.at(
        sums,
        np.searchsorted(distinct_keys, keys[non_unit_idx]),
        counts[non_unit_idx] - 1,
    )
    return distinct_keys, sums


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_pairs(keys: np.ndarray, counts: np.ndarray, n_blocks: int) -> pa.RecordBatch:
    """Sum counts by pair key and pack each tile's pairs into one `PACKED_PAIRS_SCHEMA` row."""
    keys, counts = sum_by_key(keys, counts)
    first_block, second_block = decode_pair_keys(keys).astype(np.uint32) % np.uint32(
        n_blocks
    )
    tiles = np.minimum(first_block, second_block) * n_blocks + np.maximum(
        first_block, second_block
    )
    order = np.argsort(tiles.astype(np.min_scalar_type(n_blocks**2)), kind="stable")
    tiles, sizes = np.unique(tiles, return_counts=True)
    offsets = pa.py_buffer(
        (np.append(0, np.cumsum(sizes)) * keys.itemsize).astype(np.int32)
    )
    packed = [
        pa.Array.from_buffers(
            pa.binary(), len(tiles), [None, offsets, pa.py_buffer(values[order])]
        )
        for values in (keys, counts)
    ]
    tile_coords = [coord.astype(np.int32) for coord in np.divmod(tiles, n_blocks)]
    return pa.record_batch([*tile_coords, *packed], ["low", "high", "keys", "counts"])


def unpack_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows from `pack_pairs` into sorted distinct keys and their total counts."""
    buffers = (
        b"".join(rows[name].drop_null().to_pylist()) for name in ("keys", "counts")
    )
    return sum_by_key(*(np.frombuffer(buffer, np.int64) for buffer in buffers))

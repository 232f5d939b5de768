"""Run iterative algorithms over rows of words and per-word values when neither fits on one machine.

The layout follows MLlib's ALS. Rows are partitioned once into blocks of bounded size, and words
into the same number of shards. Each block sends its per-word values to the shard that owns the
word, which sums them and replies only to the blocks containing that word. A step therefore shuffles
one vector per word and block, regardless of how many rows contain the word, and no per-row data.

Blocks and shards communicate through a DataFrame of messages, one per sender and receiver.
"""

from __future__ import annotations

import io
import math
import sys
import zlib
from collections.abc import Callable, Iterable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, pmod, size, xxhash64

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.session import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block size in words, including repeats. Larger blocks share more words between their rows.
MAX_BLOCK_WORDS = 10_000_000
MIN_BLOCK_WORDS = 250_000
CHUNK_BYTES = 1 << 22

STORED_SCHEMA = "task INT, peer INT, data BINARY"
MESSAGE_SCHEMA = f"{STORED_SCHEMA}, totals ARRAY<DOUBLE>"
# Sentinel peer ids for a task's own rows and for the state a block or shard retains between steps.
OWN_ROWS = -1
KEPT_BY_BLOCK = -2
KEPT_BY_SHARD = -3


class StepValues(NamedTuple):
    """The input or output of a step.

    ``per_word`` has one row per vector component and one column per word in the task. ``totals`` is
    a small array summed over all senders for every receiver. ``kept`` is local state passed back to
    the same task in its next step.
    """

    per_word: np.ndarray
    totals: np.ndarray = np.zeros(0)
    kept: np.ndarray | None = None


class Block:
    """A block's ``rows``, with the ``row`` and ``word`` index of each element of ``words``."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        self.row = pc.list_parent_indices(rows["words"]).to_numpy()
        self.word = self.elements("words").astype(np.intp)
        self.n_words = self.word.max(initial=-1) + 1

    def elements(self, name: str) -> np.ndarray:
        """Flatten an array column in row order."""
        return pc.list_flatten(self.rows[name]).to_numpy()

    def sum_by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element ``values`` by row."""
        return np.bincount(self.row, values, len(self.rows))

    def sum_by_word(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element ``values`` by word."""
        return np.bincount(self.word, values, self.n_words)

    def sum_over_links(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of each word's neighbours, weighted by ``weight``. Rows must be edges."""
        neighbours = self.word.reshape(-1, 2)[:, ::-1].ravel()
        weights = np.repeat(self.rows["weight"].to_numpy().astype(float), 2)
        return np.stack(
            [self.sum_by_word(values[neighbours] * weights) for values in word_values]
        )


def build_edge_rows(words: pa.Array, partners: pa.Array, weights: pa.Array) -> pa.Table:
    """Convert weighted edges to block rows in the format that `Block.sum_over_links` expects."""
    interleaved_idx = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    endpoints = pa.concat_arrays([words, partners]).take(interleaved_idx)
    pairs = pa.ListArray.from_arrays(2 * np.arange(len(words) + 1), endpoints)
    return pa.table({"words": pairs, "weight": weights})


def choose_block_count(spark: SparkSession, words: int) -> int:
    """Choose one block per core given enough ``words``, or more to stay within the size limit."""
    parallelism = min(spark.sparkContext.defaultParallelism, words // MIN_BLOCK_WORDS)
    return max(1, parallelism, math.ceil(words / MAX_BLOCK_WORDS))


class WordBlocks:
    """Rows partitioned by ``block``, an id below ``n_blocks``. Use as a context manager to cache.

    ``prepare`` converts a block's rows to the table passed to each step, which must have an array
    column ``words``.
    """

    def __init__(
        self, df: DataFrame, n_blocks: int, prepare: Callable[[pa.Table], pa.Table]
    ) -> None:
        def build_block(rows: pa.Table) -> pa.Table:
            return _serialize_block(
                rows["task"][0].as_py(), prepare(rows.drop_columns("task")), n_blocks
            )

        self._count = n_blocks
        partitioned = self._dealt(
            df.withColumn("task", col("block").cast("int")).drop("block")
        )
        blocks = checkpoint(
            partitioned.groupBy("task").applyInArrow(build_block, STORED_SCHEMA)
        )
        routes = blocks.filter("peer >= 0").selectExpr(
            "peer AS task", "task AS peer", "data"
        )
        shards = (
            self._dealt(routes)
            .groupBy("task")
            .applyInArrow(_serialize_shard, STORED_SCHEMA)
        )
        self._blocks, self._shards = self._dealt(blocks), self._dealt(shards)

    def __enter__(self) -> Self:
        for side in (self._blocks, self._shards):
            # Spark reuses a cached DataFrame's partitioning only after the cache is materialized.
            side.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()
        self._shards.unpersist()

    def in_blocks(
        self,
        step: Callable[[Block, StepValues], StepValues],
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``step`` on each block and its word values, if any. Return messages for shards."""
        return self._step(
            self._blocks,
            KEPT_BY_BLOCK,
            lambda rows, inputs: step(Block(rows), inputs),
            messages,
        )

    def in_shards(
        self, step: Callable[[StepValues], StepValues], messages: DataFrame
    ) -> DataFrame:
        """Run ``step`` on each shard's aggregated messages. Return messages for blocks."""
        return self._step(
            self._shards, KEPT_BY_SHARD, lambda _, inputs: step(inputs), messages
        )

    def block_rows(
        self,
        build_rows: Callable[[Block, StepValues], pa.Table],
        messages: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply ``build_rows`` to each block and its word values, and return the resulting rows."""

        def run(stored: pa.Table, incoming: pa.Table) -> pa.Table:
            rows, routes = _deserialize_partition(stored)
            return build_rows(
                Block(rows), _aggregate_messages(incoming, routes, KEPT_BY_BLOCK)
            )

        return self._meet(
            self._blocks, messages.filter(col("peer") != KEPT_BY_SHARD), run, schema
        )

    def word_table(
        self,
        messages: DataFrame,
        step: Callable[[StepValues], StepValues] = lambda inputs: inputs,
    ) -> DataFrame:
        """Apply ``step`` to each shard's aggregated messages and return ``(word, figures)``."""

        def run(stored: pa.Table, incoming: pa.Table) -> pa.Table:
            words, routes = _deserialize_partition(stored)
            values = step(_aggregate_messages(incoming, routes, KEPT_BY_SHARD)).per_word
            offsets = np.arange(len(words) + 1) * len(values)
            vectors = pa.ListArray.from_arrays(offsets, values.T.ravel())
            return words.append_column("figures", vectors)

        shard_messages = messages.filter(col("peer") != KEPT_BY_BLOCK)
        return self._meet(
            self._shards, shard_messages, run, "word STRING, figures ARRAY<DOUBLE>"
        )

    def hand_out(self, table: DataFrame, width: int) -> DataFrame:
        """Build messages for blocks from ``(word, figures)`` rows with vectors of length ``width``.

        Words missing from ``table`` get zero vectors.
        """

        def run(stored: pa.Table, vectors: pa.Table) -> pa.Table:
            words, routes = _deserialize_partition(stored)
            values = np.append(
                pc.list_flatten(vectors["figures"]).to_numpy(), np.zeros(width)
            )
            indices = (
                pc.index_in(words["word"], vectors["word"])
                .fill_null(len(vectors))
                .to_numpy()
            )
            return _rows_to_arrow_table(
                _build_messages(
                    stored, routes, StepValues(values.reshape(-1, width)[indices].T)
                )
            )

        shard = (
            (crc32(col("word").cast("binary")) % self._count).cast("int").alias("task")
        )
        return self._meet(
            self._shards, table.select(shard, "word", "figures"), run, MESSAGE_SCHEMA
        )

    @staticmethod
    def totals(messages: DataFrame) -> np.ndarray:
        """Sum the ``totals`` of checkpointed messages, counting each sender once."""
        by_sender = messages.filter("peer >= 0").select("peer", "totals").distinct()
        return np.sum([totals for _, totals in sorted(by_sender.collect())], axis=0)

    def _step(
        self,
        side: DataFrame,
        state_peer: int,
        step: Callable,
        messages: DataFrame | None,
    ) -> DataFrame:
        def run(stored: pa.Table, incoming: pa.Table) -> pa.Table:
            passthrough = incoming.filter(
                (pc.field("peer") < 0) & (pc.field("peer") != state_peer)
            )
            outgoing = [tuple(message.values()) for message in passthrough.to_pylist()]
            if len(stored):
                rows, routes = _deserialize_partition(stored)
                outputs = step(rows, _aggregate_messages(incoming, routes, state_peer))
                outgoing += _build_messages(stored, routes, outputs)
                if outputs.kept is not None:
                    outgoing.append(
                        (
                            stored["task"][0].as_py(),
                            state_peer,
                            _serialize_array(outputs.kept),
                            [],
                        )
                    )
            return _rows_to_arrow_table(outgoing)

        if messages is None:
            return side.groupBy("task").applyInArrow(
                lambda s: run(s, _rows_to_arrow_table([])), MESSAGE_SCHEMA
            )
        return self._meet(side, messages, run, MESSAGE_SCHEMA)

    def _meet(
        self, side: DataFrame, df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        grouped = self._dealt(df).groupBy("task")
        return (
            side.toDF(*side.columns)
            .groupBy("task")
            .cogroup(grouped)
            .applyInArrow(func, schema)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._count, "task").sortWithinPartitions("task")


def build_bag_blocks(bags: DataFrame) -> WordBlocks:
    """Partition `build_word_bags` output into blocks of distinct ``words`` and ``counts`` per row."""
    (n_words,) = bags.agg(coalesce_to_zero(F.sum(size("words")))).first()
    n_blocks = choose_block_count(bags.sparkSession, n_words)
    block = pmod(xxhash64("line_id"), lit(n_blocks))
    assigned = bags.withColumns({"block": block, "words": array_join("words", " ")})
    return WordBlocks(assigned, n_blocks, _with_counts)


def _with_counts(bags: pa.Table) -> pa.Table:
    words = pc.split_pattern(bags["words"].combine_chunks(), " ")
    ends = bags["ends"].combine_chunks()
    line_starts = words.offsets.take(pc.list_parent_indices(ends))
    run_ends = pc.add(ends.flatten(), line_starts).to_numpy()
    distinct_words = pa.ListArray.from_arrays(
        ends.offsets, words.values.take(run_ends - 1)
    )
    counts = pa.ListArray.from_arrays(
        ends.offsets, np.diff(run_ends, prepend=np.int32(0))
    )
    other_cols = bags.drop_columns(["words", "ends"])
    return other_cols.append_column("words", distinct_words).append_column(
        "counts", counts
    )


def _serialize_block(block: int, rows: pa.Table, n_shards: int) -> pa.Table:
    """Serialize a block's rows with dictionary-encoded words, plus a routing table per shard."""
    words = rows["words"].combine_chunks()
    encoded = words.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.string())
    hashes = np.fromiter(map(zlib.crc32, vocab.cast(pa.binary()).to_pylist()), np.int64)
    order = np.argsort(hashes % n_shards, kind="stable")
    per_shard = np.split(
        order, np.searchsorted(hashes[order] % n_shards, np.arange(1, n_shards))
    )
    routes = [
        pa.table({"place": indices, "word": vocab.take(indices)})
        for indices in per_shard
    ]
    word_ids = pa.ListArray.from_arrays(words.offsets, encoded.indices)
    rows = rows.drop_columns("words").append_column("words", word_ids)
    return _stored(block, rows, enumerate(routes))


def _serialize_shard(routes: pa.Table) -> pa.Table:
    """Serialize a shard's vocabulary, plus a routing table of word indices per block."""
    routes = routes.sort_by("peer")
    vocabs = [
        _deserialize_table(data)["word"].combine_chunks() for data in routes["data"]
    ]
    encoded = pa.concat_arrays(vocabs).dictionary_encode()
    per_block = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(v) for v in vocabs])[:-1]
    )
    index_tables = [pa.table({"place": indices}) for indices in per_block]
    block_routes = zip(routes["peer"].to_pylist(), index_tables, strict=True)
    return _stored(
        routes["task"][0].as_py(), pa.table({"word": encoded.dictionary}), block_routes
    )


def _stored(
    task: int, rows: pa.Table, routes: Iterable[tuple[int, pa.Table]]
) -> pa.Table:
    chunk_size = len(rows) // (rows.nbytes // CHUNK_BYTES + 1) + 1
    starts = range(0, max(len(rows), 1), chunk_size)
    # Chunk ids count down from OWN_ROWS so that row order can be restored after a shuffle.
    chunks = [
        (OWN_ROWS - i, rows.slice(start, chunk_size)) for i, start in enumerate(starts)
    ]
    parts = [
        (task, peer, _serialize_table(table), []) for peer, table in [*chunks, *routes]
    ]
    return _rows_to_arrow_table(parts).drop_columns("totals")


def _deserialize_partition(stored: pa.Table) -> tuple[pa.Table, dict[int, np.ndarray]]:
    """Return a task's rows and a mapping from each peer to the indices of their shared words."""
    parts = dict(
        zip(
            stored["peer"].to_pylist(),
            map(_deserialize_table, stored["data"]),
            strict=True,
        )
    )
    rows = pa.concat_tables(
        parts[peer] for peer in sorted(parts, reverse=True) if peer < 0
    )
    return rows, {
        peer: part["place"].to_numpy() for peer, part in parts.items() if peer >= 0
    }


def _build_messages(
    stored: pa.Table, routes: dict[int, np.ndarray], outputs: StepValues
) -> list[tuple]:
    task = stored["task"][0].as_py()
    totals = outputs.totals.astype(float).tolist()
    return [
        (peer, task, _serialize_array(outputs.per_word[:, indices].T), totals)
        for peer, indices in routes.items()
    ]


def _aggregate_messages(
    incoming: pa.Table, routes: dict[int, np.ndarray], state_peer: int
) -> StepValues | None:
    """Sum messages in sender order so that results are deterministic across task retries."""
    if not len(incoming):
        return None
    row_by_peer = {peer: row for row, peer in enumerate(incoming["peer"].to_pylist())}
    n_words = max(indices.max(initial=-1) for indices in routes.values()) + 1
    sums, totals = None, 0
    for peer, indices in sorted(routes.items()):
        values = _deserialize_array(incoming["data"][row_by_peer[peer]])
        if sums is None:
            sums = np.zeros((n_words, values.shape[1]))
        sums[indices] += values
        totals += np.array(incoming["totals"][row_by_peer[peer]].as_py())
    state = (
        _deserialize_array(incoming["data"][row_by_peer[state_peer]])
        if state_peer in row_by_peer
        else None
    )
    return StepValues(np.ascontiguousarray(sums.T), totals, state)


def _rows_to_arrow_table(rows: list[tuple]) -> pa.Table:
    id_fields = {"task": pa.int32(), "peer": pa.int32()}
    schema = pa.schema(
        {**id_fields, "data": pa.binary(), "totals": pa.list_(pa.float64())}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue()


def _deserialize_table(data: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()


def _serialize_array(values: np.ndarray) -> bytes:
    sink = io.BytesIO()
    np.save(sink, values)
    return sink.getvalue()


def _deserialize_array(data: pa.BinaryScalar) -> np.ndarray:
    return np.load(io.BytesIO(data.as_py()))

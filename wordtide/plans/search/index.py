"""Build and query an inverted index from words to line IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
)

from wordtide.operators.tokens import postings, build_word_bags
from wordtide.operators.word_set import WordSet
from wordtide.session import checkpoint, new_temp_path, get_shuffle_partitions
from wordtide.sinks.tables import write_table
from wordtide.sources.tables import read_corpus

INDEX_SCHEMA = "word STRING, block_no BIGINT, line_ids ARRAY<BIGINT>, cnt BIGINT"


def build_index(
    lines: DataFrame, stop_words: WordSet, block_size: int = 1000
) -> DataFrame:
    """Build each word's sorted posting list, split into blocks of ``block_size``.

    Postings are shuffled once into evenly sized, sorted range partitions, which spreads frequent
    words across tasks. Blocks are built within each partition, and only those that span a partition
    boundary are shuffled again. Both broadcast tables have at most two rows per partition.

    Returns ``(word, block_no, line_ids, cnt)``.
    """
    sort_cols = ["word", "line_id"]
    sorted_postings = checkpoint(
        postings(build_word_bags(lines, stop_words))
        .repartitionByRange(get_shuffle_partitions(lines.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    offsets = checkpoint(_partition_boundary_offsets(sorted_postings))
    block_no = expr(f"(earlier + place - first_place) div {block_size}")
    numbered_postings = sorted_postings.join(
        broadcast(offsets), ["slice", "word"], "left"
    ).select("word", coalesce(block_no, lit(0)).alias("block_no"), "line_id", "cnt")

    block_keys = ["word", "block_no"]
    boundary_blocks = offsets.filter(col("earlier") % block_size > 0)
    boundary_blocks = broadcast(
        boundary_blocks.selectExpr("word", f"earlier div {block_size} AS block_no")
    )
    boundary_groups = numbered_postings.join(
        boundary_blocks, block_keys, "left_semi"
    ).groupBy(*block_keys)
    return _split_into_blocks(
        numbered_postings.join(boundary_blocks, block_keys, "left_anti"), block_size
    ).union(boundary_groups.agg(sort_array(collect_list("line_id")), F.sum("cnt")))


def _partition_boundary_offsets(sorted_postings: DataFrame) -> DataFrame:
    """Compute offsets for the first and last word of each partition.

    ``first_place`` is the word's first row ID in the partition, and ``earlier`` is its number of
    postings in preceding partitions.
    """
    bounds = sorted_postings.groupBy("slice").agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    boundary_rows = sorted_postings.join(broadcast(bounds), "slice").filter(
        "place IN (low, high)"
    )
    running_total = F.sum("size").over(Window.partitionBy("word").orderBy("slice"))
    return (
        sorted_postings.join(
            broadcast(boundary_rows.select("slice", "word")),
            ["slice", "word"],
            "left_semi",
        )
        .groupBy("slice", "word")
        .agg(F.min("place").alias("first_place"), count("*").alias("size"))
        .withColumn("earlier", running_total - col("size"))
    )


def _split_into_blocks(sorted_postings: DataFrame, block_size: int) -> DataFrame:
    """Split each sorted ``(word, block_no)`` group into blocks numbered from its ``block_no``.

    Uses ``mapInArrow`` because Spark does not know the rows are already sorted and would shuffle
    them again for a ``groupBy``.
    """

    def build_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch["word"]
        block_numbers = batch["block_no"].to_numpy()
        is_group_start = np.ones(len(words), bool)
        is_group_start[1:] = pc.not_equal(words[1:], words[:-1])
        is_group_start[1:] |= np.diff(block_numbers) > 0
        group_starts = np.maximum.accumulate(np.arange(len(words)) * is_group_start)
        block_offsets, pos_in_block = np.divmod(
            np.arange(len(words)) - group_starts, block_size
        )
        block_starts = np.flatnonzero(pos_in_block == 0)
        columns = {
            "word": words.take(block_starts),
            "block_no": (block_numbers[group_starts] + block_offsets)[block_starts],
            "line_ids": pa.ListArray.from_arrays(
                [*block_starts, len(words)], batch["line_id"]
            ),
            "cnt": np.add.reduceat(batch["cnt"].to_numpy(), block_starts),
        }
        return pa.record_batch(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            combined_batch = pa.concat_batches([*pending, batch])
            blocks = build_blocks(combined_batch)
            yield blocks[:-1]
            # The last block may continue in the next batch, so buffer it with its block number.
            tail_size = len(blocks["line_ids"][-1])
            tail_block_numbers = pa.repeat(blocks["block_no"][-1], tail_size)
            pending = [
                combined_batch[-tail_size:].set_column(
                    1, combined_batch.field(1), tail_block_numbers
                )
            ]
        yield from map(build_blocks, pending)

    return sorted_postings.mapInArrow(process_partition, INDEX_SCHEMA)


def write_index(index: DataFrame, output: str) -> DataFrame:
    """Write the index in its existing sort order by word, so lookups can skip most row groups."""
    return write_table(index, output)


def find_lines_with_word(index: DataFrame, word: str) -> DataFrame:
    """Return the ``line_id`` of every line that contains ``word``."""
    return index.filter(col("word") == word).select(
        explode("line_ids").alias("line_id")
    )


def inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index, excluding stop words, so headline lookups avoid a full scan.

    Returns ``(word, block_no, line_ids, cnt)``.
    """
    index = build_index(*read_corpus(spark, data_dir))
    return write_index(index, output or new_temp_path(spark, "inverted_index"))

"""Cluster headlines into themes with k-means on their word counts.

Centroids have one value per vocabulary word. MLlib would hold them on one machine, so here they are
sharded with `WordBlocks`, and each block of lines receives only the values for its own words.
They are saved as a table with one row per word and one column per cluster.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.operators.ranking import top_k
from wordtide.operators.tokens import postings, build_word_bags
from wordtide.operators.word_blocks import (
    Block,
    StepValues,
    WordBlocks,
    build_bag_blocks,
)
from wordtide.operators.word_set import WordSet
from wordtide.session import checkpoint, new_temp_path
from wordtide.sinks.tables import write_tables
from wordtide.sources.tables import read_corpus

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = "line_id BIGINT, cluster_id INT, sq_distance DOUBLE"
CENTROID_PREFIX = "centre_"
TOP_WORDS_PER_CLUSTER = 10


def cluster_lines(
    lines: DataFrame,
    output: str,
    stop_words: WordSet,
    clusters: int = 20,
    min_lines: int = 5,
    tolerance: float = 0.02,
) -> DataFrame:
    """Run k-means on the lines and return ``(line_id, cluster_id, sq_distance)``.

    The vocabulary is the words that appear in at least ``min_lines`` lines; lines with none of them
    are omitted. Each line is an L2-normalized count vector, and a centroid is the mean of its
    lines. Iteration stops when the fraction of lines that would change cluster is at most
    ``tolerance``. Writes ``centres`` and ``clusters`` (sizes and top words) under ``output``.
    """
    bags = build_word_bags(lines, stop_words)
    doc_freqs = postings(bags).groupBy("word").agg(count("*").alias("df"))
    vocabulary = checkpoint(doc_freqs.filter(col("df") >= min_lines))
    if vocabulary.isEmpty():
        return lines.sparkSession.createDataFrame([], RESULT_SCHEMA)
    with build_bag_blocks(bags) as blocks:
        sums = checkpoint(_init_clusters(blocks, vocabulary, clusters))
        while True:
            means = checkpoint(blocks.in_shards(_compute_centroids, sums))
            next_sums = checkpoint(blocks.in_blocks(_reassign_clusters, means))
            num_reassigned, *line_counts = blocks.totals(next_sums)
            if num_reassigned <= tolerance * sum(line_counts):
                break
            sums = next_sums
        assignments = checkpoint(
            blocks.block_rows(_distances_to_assigned_centroids, means, RESULT_SCHEMA)
        )
        sizes = {
            cluster: int(size)
            for cluster, size in enumerate(blocks.totals(sums)[1:])
            if size
        }
        columns = [
            f"figures[{cluster + 1}] AS {CENTROID_PREFIX}{cluster}" for cluster in sizes
        ]
        centres = checkpoint(
            blocks.word_table(sums, _compute_centroids)
            .selectExpr("word", "bigint(figures[0]) AS df", *columns)
            .filter("df > 0")
        )

    write_tables(
        {"centres": centres, "clusters": _describe_clusters(centres, sizes)}, output
    )
    return assignments


def predict_clusters(
    lines: DataFrame, stop_words: WordSet, centres_path: str
) -> DataFrame:
    """Assign new lines to the nearest saved centroid, ignoring out-of-vocabulary words."""
    centres = lines.sparkSession.read.parquet(centres_path)
    columns = _centroid_columns(centres)
    cluster_ids = np.array(list(columns))
    sq_norms = np.array(
        centres.agg(*(F.sum(mean * mean) for mean in columns.values())).first()
    )

    def assign_clusters(block: Block, values: StepValues) -> pa.Table:
        vectors = _LineVectors(block, values)
        distances = vectors.distances(values._replace(totals=sq_norms))
        return vectors.result(
            cluster_ids[_nearest_cluster(distances)], distances.min(axis=0)
        )

    word_values = centres.select(
        "word", array("df", *columns.values()).alias("figures")
    )
    with build_bag_blocks(build_word_bags(lines, stop_words)) as blocks:
        block_values = blocks.hand_out(word_values, len(columns) + 1)
        return checkpoint(
            blocks.block_rows(assign_clusters, block_values, RESULT_SCHEMA)
        )


class _LineVectors:
    """A block's lines as unit vectors. Each word's first value is its ``df``, or 0 if rare."""

    def __init__(self, block: Block, values: StepValues) -> None:
        self._block = block
        self._is_common = (values.per_word[0] > 0)[block.word]
        counts = block.elements("counts").astype(float) * self._is_common
        norms = np.sqrt(block.sum_by_row(counts * counts))
        self._has_words = norms > 0
        self._values = counts / np.maximum(norms, 1)[block.row]

    def sums(
        self, labels: np.ndarray, previous_labels: np.ndarray, clusters: int
    ) -> StepValues:
        """Return each word's document frequency and per-cluster sums.

        ``totals`` holds the number of reassigned lines, followed by the cluster sizes.
        """
        block = self._block
        flat_indices = labels[block.row] * block.n_words + block.word
        sums = np.bincount(
            flat_indices, self._values, clusters * block.n_words
        ).reshape(clusters, -1)
        num_reassigned = np.count_nonzero((labels != previous_labels) & self._has_words)
        totals = np.append(
            num_reassigned, np.bincount(labels[self._has_words], minlength=clusters)
        )
        compact_labels = labels.astype(np.min_scalar_type(clusters))
        return StepValues(
            np.vstack([block.sum_by_word(self._is_common), sums]),
            totals,
            compact_labels,
        )

    def distances(self, centres: StepValues) -> np.ndarray:
        """Return the squared distance from each centroid to each line."""
        block = self._block
        distances = np.empty((len(centres.totals), len(block.rows)))
        for cluster, centre in enumerate(centres.per_word[1:]):
            dot_products = block.sum_by_row(centre[block.word] * self._values)
            distances[cluster] = np.maximum(
                1 + centres.totals[cluster] - 2 * dot_products, 0
            )
        return distances

    def result(self, labels: np.ndarray, distances: np.ndarray) -> pa.Table:
        """Return `RESULT_SCHEMA` rows for the lines with at least one vocabulary word."""
        columns = [self._block.rows["line_id"], labels.astype(np.int32), distances]
        return pa.table(columns, ["line_id", "cluster_id", "sq_distance"]).filter(
            self._has_words
        )


def _init_clusters(
    blocks: WordBlocks, vocabulary: DataFrame, clusters: int
) -> DataFrame:
    """Return the initial sums for one cluster per seed word, plus one for the remaining lines.

    Short texts cluster around single words, so this converges in an iteration or two where random
    initialization needs many. Seeds are the words that are most often a line's highest-``df`` word,
    which skips the second word of a fixed phrase. A line with several seeds is assigned to the
    lowest-ranked one, because it is the most specific.
    """
    sentinel_rank = 3 * clusters + 1
    candidates = top_k(vocabulary, sentinel_rank - 1, order=[desc("df"), "word"]).drop(
        "df"
    )
    freq_and_rank = (
        array("df", coalesce_to_zero("rank")).cast("array<double>").alias("figures")
    )
    ranked = vocabulary.join(broadcast(candidates), "word", "left").select(
        "word", freq_and_rank
    )
    block_values = checkpoint(blocks.hand_out(ranked, 2))

    def count_lines_by_best_rank(block: Block, values: StepValues) -> pa.Table:
        ranks = values.per_word[1].astype(np.int64)[block.word]
        best_ranks = np.full(len(block.rows), sentinel_rank)
        np.minimum.at(best_ranks, block.row[ranks > 0], ranks[ranks > 0])
        rank_counts = np.unique(
            best_ranks[best_ranks < sentinel_rank], return_counts=True
        )
        return pa.table(list(rank_counts), ["rank", "lines"])

    by_rank = blocks.block_rows(
        count_lines_by_best_rank, block_values, "rank BIGINT, lines BIGINT"
    ).groupBy("rank")
    ranked_seeds = by_rank.agg(F.sum("lines").alias("lines")).orderBy(
        desc("lines"), "rank"
    )
    rank_to_cluster = np.zeros(sentinel_rank, np.int64)
    for cluster, row in enumerate(ranked_seeds.take(clusters - 1), start=1):
        rank_to_cluster[row.rank] = cluster

    def assign_initial_clusters(block: Block, values: StepValues) -> StepValues:
        labels = np.zeros(len(block.rows), np.int64)
        word_clusters = rank_to_cluster[values.per_word[1].astype(np.int64)]
        np.maximum.at(labels, block.row, word_clusters[block.word])
        return _LineVectors(block, values).sums(labels, labels, clusters)

    return blocks.in_blocks(assign_initial_clusters, block_values)


def _compute_centroids(sums: StepValues) -> StepValues:
    """Return each word's ``df`` and per-cluster means, with squared centroid norms in ``totals``.

    An empty cluster gets an infinite norm, so no line is assigned to it.
    """
    sizes = sums.totals[1:]
    means = sums.per_word[1:] / np.maximum(sizes, 1)[:, None]
    sq_norms = np.where(sizes > 0, (means * means).sum(axis=1), np.inf)
    return StepValues(np.vstack([sums.per_word[0], means]), sq_norms)


def _nearest_cluster(distances: np.ndarray) -> np.ndarray:
    """Return the index of each line's nearest centroid.

    Distances are rounded to nine decimals so identical lines agree regardless of summation order.
    """
    scaled = distances * 1e9
    return np.rint(scaled, out=scaled).argmin(axis=0)


def _reassign_clusters(block: Block, centres: StepValues) -> StepValues:
    vectors = _LineVectors(block, centres)
    return vectors.sums(
        _nearest_cluster(vectors.distances(centres)), centres.kept, len(centres.totals)
    )


def _distances_to_assigned_centroids(block: Block, centres: StepValues) -> pa.Table:
    vectors = _LineVectors(block, centres)
    labels = centres.kept
    return vectors.result(
        labels, vectors.distances(centres)[labels, np.arange(len(labels))]
    )


def _centroid_columns(centres: DataFrame) -> dict[int, Column]:
    names = [name for name in centres.columns if name.startswith(CENTROID_PREFIX)]
    return {int(name.removeprefix(CENTROID_PREFIX)): col(name) for name in names}


def _describe_clusters(centres: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Return ``(cluster_id, line_cnt, rank, word, weight)`` for each cluster's top words."""
    cluster_structs = [
        struct(
            lit(cluster).alias("cluster_id"),
            lit(sizes[cluster]).cast("long").alias("line_cnt"),
            centre.alias("weight"),
        )
        for cluster, centre in _centroid_columns(centres).items()
    ]
    weights = centres.select("word", inline(array(*cluster_structs))).filter(
        "weight > 0"
    )
    return top_k(
        weights,
        TOP_WORDS_PER_CLUSTER,
        ["cluster_id", "line_cnt"],
        [desc("weight"), "word"],
    )


def cluster_headlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each headline to one of 20 themes for browsing or ranking the archive.

    Returns ``(line_id, cluster_id, sq_distance)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    return cluster_lines(
        lines, output or new_temp_path(spark, "cluster_headlines"), stop_words
    )

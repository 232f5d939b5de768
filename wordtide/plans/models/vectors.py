"""Find similar words using embeddings built from co-occurrence counts.

A word's contexts are weighted by positive pointwise mutual information (PPMI) and reduced to a few
dimensions by hashed random projection. Each further pass replaces a word's vector with the weighted
sum of its context vectors. This power iteration keeps the dominant components and damps the noise.
Co-occurrence counts stay partitioned in tiles, and each pass sends a tile only its words' vectors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from wordtide.operators.counts import count_words
from wordtide.operators.joins import Lookup
from wordtide.operators.pair_tiles import (
    PACKED_PAIRS_SCHEMA,
    CountsById,
    coalesce_batches,
    assign_word_ids,
    pack_pairs,
    decode_pair_keys,
    encode_pair_keys,
    unpack_pairs,
)
from wordtide.operators.ranking import score_order, top_k
from wordtide.operators.tokens import explode_words, with_filtered_words
from wordtide.operators.word_blocks import (
    Block,
    StepValues,
    WordBlocks,
    choose_block_count,
    build_edge_rows,
)
from wordtide.operators.word_set import WordSet
from wordtide.session import checkpoint
from wordtide.sources.tables import read_corpus

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each vector is replicated once per block, so blocks are large and multiplied in small row batches.
WORDS_PER_BLOCK = 1 << 16
SCORES_AT_ONCE = 1 << 22
MAX_PAIR_BATCH_BYTES = 1 << 25


def find_similar_words(
    lines: DataFrame,
    stop: WordSet,
    k: int = 10,
    min_count: int = 10,
    dimensions: int = 32,
    window: int = 2,
    passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Find each vocabulary word's ``k`` nearest neighbours by cosine similarity.

    The vocabulary is the words that occur at least ``min_count`` times. A word's contexts are the
    vocabulary words within ``window`` positions after filtering. Texts are deduplicated so that
    repeated lines do not inflate co-occurrence counts. Words with no positive-PMI context have no
    vector and are omitted.

    Returns ``(word, rank, similar_word, similarity)``.
    """
    texts = checkpoint(with_filtered_words(lines, stop).select("words").distinct())
    counts = count_words(texts.select(explode("words").alias("word")))
    vocabulary, counts_by_id = assign_word_ids(
        counts.filter(col("cnt") >= min_count), ["cnt"], "cnt"
    )
    ids = vocabulary.table.select(col("id").cast("string"), "word")
    signs = [expr(f"sign(hash({seed}, 'x{dim}', word))") for dim in range(dimensions)]
    projection = ids.select("id", array(*signs)).toDF("word", "figures")
    with _build_context_matrix(texts, vocabulary, counts_by_id, window) as contexts:
        sums = contexts.in_blocks(
            _sum_context_vectors, contexts.hand_out(projection, dimensions)
        )
        for _ in range(passes - 1):
            sums = contexts.in_blocks(
                _sum_centred_context_vectors,
                contexts.in_shards(_normalize_vectors, sums),
            )
        unit_vectors = contexts.word_table(sums, _normalize_vectors).toDF("id", "unit")
        unit_vectors = checkpoint(unit_vectors.join(ids, "id"))
    components = [col("unit")[dim] for dim in range(dimensions)]
    means = unit_vectors.agg(*map(avg, components)).first()
    centred = [
        component - (mean or 0.0)
        for component, mean in zip(components, means, strict=True)
    ]
    return rank_neighbours(
        unit_vectors.select("word", array(*centred).alias("vector")), k
    )


def _build_context_matrix(
    texts: DataFrame, vocabulary: Lookup, counts_by_id: CountsById, window: int
) -> WordBlocks:
    """Build the sparse PPMI matrix as weighted edges between vocabulary word IDs."""
    pair_cols = ["word", "partner"]
    total = vocabulary.total_weight
    pairs = (
        explode_words(texts)
        .select(
            "word", explode(F.slice("words", col("pos") + 2, window)).alias("partner")
        )
        .filter(col("word") != col("partner"))
        .select(least(*pair_cols).alias("word"), greatest(*pair_cols).alias("partner"))
    )
    for name in pair_cols:
        pairs = (
            vocabulary.renamed({"word": name, "id": f"{name}_id"}, [name])
            .join(pairs)
            .drop("cnt")
        )
    num_blocks = math.isqrt(
        2 * choose_block_count(texts.sparkSession, 2 * window * total)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, MAX_PAIR_BATCH_BYTES):
            keys = encode_pair_keys(*(column.to_numpy() for column in batch.columns))
            yield pack_pairs(keys, np.ones_like(keys), num_blocks)

    def compute_ppmi(packed: pa.Table) -> pa.Table:
        keys, pair_counts = unpack_pairs(packed)
        ((word_cnt, partner_cnt),) = counts_by_id.of(decode_pair_keys(keys))
        pmi = np.log(pair_counts / (2 * window * word_cnt / total * partner_cnt))
        return build_edge_rows(
            *map(pa.array, [*decode_pair_keys(keys[pmi > 0]), pmi[pmi > 0]])
        )

    packed = pairs.select("word_id", "partner_id").mapInArrow(
        pack_batches, PACKED_PAIRS_SCHEMA
    )
    tiled = packed.withColumn("block", expr("high * (high + 1) div 2 + low"))
    return WordBlocks(tiled, math.comb(num_blocks + 1, 2), compute_ppmi)


def _sum_context_vectors(contexts: Block, vectors: StepValues) -> StepValues:
    """Return the weighted sum of each word's context vectors."""
    return StepValues(contexts.sum_over_links(vectors.per_word))


def _sum_centred_context_vectors(contexts: Block, units: StepValues) -> StepValues:
    mean = units.totals[1:] / max(units.totals[0], 1)
    return _sum_context_vectors(contexts, StepValues(units.per_word - mean[:, None]))


def _normalize_vectors(sums: StepValues) -> StepValues:
    """Return the L2-normalized vectors, with their count and sum in ``totals``."""
    unit_vectors = sums.per_word / np.maximum(
        np.linalg.norm(sums.per_word, axis=0), 1e-12
    )
    return StepValues(
        unit_vectors, np.append(unit_vectors.shape[1], unit_vectors.sum(axis=1))
    )


def rank_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each materialized ``(word, vector)`` row.

    Words are hash-partitioned into blocks of bounded size. Each task multiplies two blocks and
    emits only the top matches per word, so all-pairs similarities are never materialized as rows.
    """
    num_words = vectors.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    min_blocks = math.isqrt(min(2 * parallelism, num_words**2 // SCORES_AT_ONCE))
    num_blocks = max(num_words // WORDS_PER_BLOCK + 1, min_blocks)
    block_id = pmod(F.hash("word"), lit(num_blocks))
    all_block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    queries = vectors.select(
        "*",
        lit(True).alias("asks"),
        block_id.alias("row"),
        all_block_ids.alias("column"),
    )
    candidates = vectors.select("*", lit(False), all_block_ids, block_id)

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("word")
        words = tile["word"]
        is_query = tile["asks"].to_numpy()
        embeddings = pc.list_flatten(tile["vector"]).to_numpy().reshape(len(tile), -1)
        embeddings = embeddings / np.maximum(
            np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-12
        )
        # Request k + 1 matches because the word itself may be among them.
        indices, scores = _top_k_dot_products(
            embeddings[is_query], embeddings[~is_query], k + 1
        )
        columns = {
            "word": words.take(np.repeat(np.flatnonzero(is_query), indices.shape[1])),
            "similar_word": words.take(np.flatnonzero(~is_query)[indices.ravel()]),
            "similarity": scores.ravel().clip(-1, 1),
        }
        return pa.table(columns)

    neighbours = (
        queries.union(candidates)
        .withColumn("tile", col("row") * num_blocks + col("column"))
        .repartitionById(num_blocks**2, "tile")
        .groupBy("tile")
        .applyInArrow(
            search_tile, "word STRING, similar_word STRING, similarity DOUBLE"
        )
        .filter("word != similar_word")
    )
    return top_k(neighbours, k, ["word"], score_order("similarity", "similar_word"))


def _top_k_dot_products(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each query's ``k`` largest dot products, unordered.

    Products equal to six decimals are tied, as in `score_order`. Ties go to the lowest index.
    """
    k = min(k, len(candidates))
    negated = -candidates.T
    indices = np.empty((len(queries), k), np.intp)
    scores = np.empty((len(queries), k))
    if k:
        batch_size = math.ceil(SCORES_AT_ONCE / len(candidates))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            products = queries[batch] @ negated
            indices[batch] = _smallest_k_indices(products, k)
            scores[batch] = -np.take_along_axis(products, indices[batch], axis=1)
    return indices, scores


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    is_candidate = values <= np.take_along_axis(values, indices[:, -1:], axis=1) + 1e-6
    for row, candidates in enumerate(map(np.flatnonzero, is_candidate)):
        if len(candidates) > k:
            order = np.argsort(values[row, candidates].round(6), kind="stable")
            indices[row] = candidates[order[:k]]
    return indices


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely synonyms and variants: the ten nearest neighbours of each frequent word.

    Returns ``(word, rank, similar_word, similarity)``.
    """
    return find_similar_words(*read_corpus(spark, data_dir))

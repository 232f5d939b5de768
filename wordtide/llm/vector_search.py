"""Exact top-k inner-product search by no-random-access aggregation (NRA; Fagin et al., 2003).

Each dimension has a list of candidates sorted by that component, which a query scans in the
direction given by its own component's sign. At any depth, the scanned entries give lower and upper
bounds on each candidate's score. The scan stops once all but a few candidates have an upper bound
below the k-th largest lower bound, and exact scores are computed only for those few.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one block against one shard. Nothing is broadcast or collected. Early termination is
data-dependent: it happens early when a few dimensions dominate, and late on dense, uniform vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.llm.arrays import concat_ranges
from wordtide.operators.ranking import top_k
from wordtide.session import checkpoint, get_shuffle_partitions

SHARD_VECTORS = 1 << 15
BLOCK_QUERIES = 1 << 15
# Maximum total components per shard or block, so each holds fewer high-dimensional vectors.
MAX_COMPONENTS = 1 << 21
QUERIES_AT_ONCE = 64
# Scan depths, as fractions of the list length, at which the bounds are checked.
DEPTHS = (1 / 16, 1 / 2, 7 / 8, 31 / 32, 1)
# If less than this fraction of a batch finishes at a depth, the remaining batches skip that check.
BRUTE_FORCE_THRESHOLD = 0.5
CANDIDATES_PER_RESULT = 4

INT64_LIMITS = np.iinfo(np.int64)


def quantized(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; null if any is null, infinite or NaN."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector`` (see `quantized`). A
    query never matches its own id. Ranks start at 1, and ties are broken by ascending id.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Duplicate ids are resolved by keeping the greatest vector. Scores are clamped to
    the 64-bit range. Other columns are ignored, and empty input produces an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    (n_queries, n_candidates), dims = zip(
        _shape(queries), _shape(candidates), strict=True
    )
    max_vectors = max(1, MAX_COMPONENTS // max(1, *dims))
    n_shards = n_candidates // min(SHARD_VECTORS, max_vectors) + 1
    min_blocks = n_queries // min(BLOCK_QUERIES, max_vectors) + 1
    # Candidates are replicated per block, so use only enough blocks to keep the cores busy.
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(min_blocks, min(n_cores // n_shards, n_queries // 512))

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            "*",
            pmod(xxhash64("vec_id"), lit(n_buckets)).alias(bucket_col),
            explode(sequence(lit(0), lit(n_replicas - 1).cast("long"))).alias(
                replica_col
            ),
            lit(bucket_col == "block").alias("is_query"),
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    n_partitions = get_shuffle_partitions(queries.sparkSession)
    tile_matches = (
        assign_tiles(queries, "block", n_blocks, "shard", n_shards)
        .unionByName(assign_tiles(candidates, "shard", n_shards, "block", n_blocks))
        .withColumn("task", expr(f"int((block * {n_shards} + shard) % {n_partitions})"))
        .repartitionById(n_partitions, "task")
        .groupBy("task", "block", "shard")
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_matches = top_k(tile_matches, k, ["query_id"], [desc("score"), "vec_id"])
    return top_matches.withColumn("rank", col("rank").cast("int"))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return checkpoint(valid.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum length."""
    return tuple(
        vectors.agg(count("*"), coalesce_to_zero(F.max(size("vector")))).first()
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates in one shard for each query in one block."""
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_matrix(tile["vector"])
    queries = vectors[is_query]
    candidates = vectors[~is_query]
    query_ids = ids[is_query]
    candidate_ids = ids[~is_query]

    matches = [np.empty((3, 0), np.int64)]
    # Request k + 1 candidates, since one of them may be the query itself.
    for query_idx, candidate_idx in select_top_k_candidates(
        queries, candidates, min(k + 1, len(candidates))
    ):
        is_not_self = query_ids[query_idx] != candidate_ids[candidate_idx]
        query_idx = query_idx[is_not_self]
        candidate_idx = candidate_idx[is_not_self]
        scores = (queries[query_idx] * candidates[candidate_idx]).sum(axis=1)
        scores = scores.clip(-INT64_LIMITS.max, INT64_LIMITS.max).astype(np.int64)
        order = np.lexsort((candidate_idx, -scores, query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        matches.append(
            np.stack([query_ids[query_idx], candidate_ids[candidate_idx], scores])[
                :, top_idx
            ]
        )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as rows, using the fastest dtype that keeps all scores and bounds exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row_idx, concat_ranges(0, lengths)] = pc.list_flatten(vectors).to_numpy()
    max_score = max(int(matrix.max()), -int(matrix.min())) ** 2 * matrix.shape[1]
    dtype_limits = {np.float32: 1 << 24, np.float64: 1 << 53, np.int64: 1 << 63}
    return matrix.astype(
        next((t for t, limit in dtype_limits.items() if max_score < limit), object)
    )


def select_top_k_candidates(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(query, candidate)`` row indices covering each query's top ``k`` as it finishes."""
    if not k:
        return
    weights = np.maximum(np.hstack([queries, -queries]), 0)
    is_active = np.ones(len(queries), bool)
    for lower_bounds, upper_bounds, is_exhausted in _scan_sorted_lists(candidates):
        active_idx = np.flatnonzero(is_active)
        if not len(active_idx):
            return
        for batch in np.array_split(active_idx, -(-len(active_idx) // QUERIES_AT_ONCE)):
            min_scores = weights[batch] @ lower_bounds
            max_scores = weights[batch] @ upper_bounds
            threshold = np.partition(min_scores, -k, axis=1)[:, [-k]]
            may_qualify = max_scores >= threshold
            if is_exhausted:
                is_tied = max_scores == threshold
                may_qualify &= ~is_tied | (np.cumsum(is_tied, axis=1) <= k)
            is_finished = (
                np.count_nonzero(may_qualify, axis=1) <= CANDIDATES_PER_RESULT * k
            )
            is_active[batch[is_finished]] = False
            query_idx, candidate_idx = np.nonzero(may_qualify[is_finished])
            yield batch[is_finished][query_idx], candidate_idx
            if is_finished.mean() < BRUTE_FORCE_THRESHOLD:
                break


def _scan_sorted_lists(
    candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Scan the sorted lists in descending order, yielding at each depth in `DEPTHS`.

    Yields lower and upper bounds on each candidate's entry in each list, and whether the scan is
    complete. An unscanned entry lies between the last scanned value and its list's minimum.
    """
    ascending_idx = np.argsort(candidates.T, axis=1)
    components = np.take_along_axis(candidates.T, ascending_idx, axis=1)
    # An ascending scan of a list is equivalent to a descending scan of its negation.
    candidate_idx = np.vstack([ascending_idx[:, ::-1], ascending_idx], dtype=np.int32)
    entries = np.vstack([components[:, ::-1], -components])

    lower_bounds = np.repeat(entries[:, -1:], len(candidates), axis=1)
    depths = sorted({max(1, int(fraction * len(candidates))) for fraction in DEPTHS})
    for start, end in pairwise([0, *depths]):
        np.put_along_axis(
            lower_bounds, candidate_idx[:, start:end], entries[:, start:end], axis=1
        )
        yield lower_bounds, np.maximum(lower_bounds, entries[:, [end - 1]]), end == len(
            candidates
        )

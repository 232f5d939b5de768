"""Check that top-k search over sorted lists with early termination exactly matches brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import rows
from wordtide.llm import quantized, top_inner_products, vector_search


def create_vectors_df(spark, data):
    return spark.createDataFrame(
        list(data), "vec_id long, vector array<long>"
    ).coalesce(2)


def reference_search(data, k):
    results = []
    for query_id, query in data:
        scored = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in data if i != query_id
        ]
        results += [
            (query_id, n + 1, i, -neg_score)
            for n, (neg_score, i) in enumerate(sorted(scored)[:k])
        ]
    return results


@pytest.mark.parametrize("largest", [1, 40, 10**6, 10**9])
def test_results_match_brute_force_across_tiles(spark, monkeypatch, largest):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 120)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 200)
    vectors = (
        np.random.default_rng(0).integers(-largest, largest + 1, (200, 8)).tolist()
    )
    data = list(enumerate([*vectors, *100 * vectors[:1], [0] * 8]))
    df = create_vectors_df(spark, data)
    assert rows(top_inner_products(df, df, 5)) == reference_search(data, 5)


def test_high_dimensional_vectors_use_smaller_tiles(spark, monkeypatch):
    original_search_tile = vector_search._search_tile

    def search_tile_with_size_limit(tile, k):
        if len(tile) > 60:
            raise MemoryError(f"A tile of {len(tile)} wide vectors")
        return original_search_tile(tile, k)

    monkeypatch.setattr(vector_search, "MAX_COMPONENTS", 15 * 256)
    monkeypatch.setattr(vector_search, "_search_tile", search_tile_with_size_limit)
    data = list(
        enumerate(np.random.default_rng(0).integers(-9, 10, (80, 256)).tolist())
    )
    df = create_vectors_df(spark, data)
    assert rows(top_inner_products(df, df, 5)) == reference_search(data, 5)


def test_search_terminates_early_when_first_depth_determines_top_k(monkeypatch):
    monkeypatch.setattr(vector_search, "DEPTHS", vector_search.DEPTHS[:1])
    candidates = np.random.default_rng(0).integers(-5, 6, (1_000, 4))
    candidates[[10, 20, 30]] = [90, -90, 90, -90]
    ((query_indices, candidate_indices),) = vector_search.select_top_k_candidates(
        np.array([[1, -2, 3, -4]]), candidates, 3
    )
    assert (query_indices.tolist(), candidate_indices.tolist()) == (
        [0, 0, 0],
        [10, 20, 30],
    )


@pytest.mark.parametrize("n_candidates", [1, 2, 17, 600])
def test_queries_terminating_at_different_depths_find_top_k_without_duplicates(
    monkeypatch, n_candidates
):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 4)
    rng = np.random.default_rng(0)
    k = min(3, n_candidates)
    candidates = rng.integers(-50, 51, (n_candidates, 16))
    density = np.linspace(0, 1, 90)[:, None] ** 2
    queries = rng.integers(-50, 51, (90, 16)) * (rng.random((90, 16)) < density)
    query_indices, candidate_indices = np.hstack(
        list(vector_search.select_top_k_candidates(queries, candidates, k))
    )
    for i, scores in enumerate(queries @ candidates.T):
        selected = candidate_indices[query_indices == i].tolist()
        assert len(selected) == len(set(selected))
        assert set(np.argsort(-scores, kind="stable")[:k]) <= set(selected)


def test_invalid_vectors_are_dropped_and_short_vectors_are_padded(spark):
    data = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (1, [0.1]),
        (2, [1.0]),
        (3, []),
        (None, [1.0]),
    ]
    data += [(4, None), (5, [1.0, None]), (6, [float("nan")]), (7, [float("-inf")])]
    raw_df = spark.createDataFrame(
        data, "vec_id long, embedding array<float>"
    ).coalesce(1)
    df = raw_df.withColumns(
        {"vector": quantized(col("embedding"), 64), "score": lit("mine")}
    )
    assert rows(top_inner_products(df, df, 20)) == reference_search(
        [(1, [32, -1]), (2, [64]), (3, [])], 20
    )


def test_scores_beyond_64_bits_are_clipped(spark):
    raw_df = spark.createDataFrame(
        [(1, [1e30]), (2, [3e38])], "vec_id long, embedding array<float>"
    )
    df = raw_df.coalesce(1).withColumn("vector", quantized(col("embedding"), 64))
    assert rows(top_inner_products(df, df, 1).select("score")) == 2 * [(2**63 - 1,)]


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        rows(top_inner_products(non_empty_df, empty_df, 3))
        == rows(top_inner_products(empty_df, non_empty_df, 3))
        == []
    )

"""Tests for shuffle volume and block-size invariance in iterative and pairwise jobs."""

import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from tests.support import create_lines_df, rows, count_shuffled_rows
from wordtide.operators import word_blocks
from wordtide.operators.page_rank import page_rank
from wordtide.operators.word_set import NO_STOP_WORDS
from wordtide.plans.associations.companions import rank_cooccurring_words
from wordtide.plans.models import vectors
from wordtide.plans.models.themes import cluster_lines
from wordtide.plans.models.topics import fit_topic_model

# The vocabulary and lines are synthetic test data.
WORDS = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
# Small enough to leave some blocks and shards empty.
FEW_LINES = ["2008 a a b a", "2009 b c c d", "2009 a d b c", "d d c", None]


def create_random_lines_df(spark, num_lines: int, words_per_line: int, vocab_size: int):
    rng = random.Random(4)
    texts = [
        f"2012 {' '.join(rng.sample(WORDS[:vocab_size], words_per_line))}"
        for _ in range(num_lines)
    ]
    return create_lines_df(spark, texts)


def assert_block_size_invariant(monkeypatch, job, max_block_words: int):
    expected = rows(job())
    monkeypatch.setattr(word_blocks, "MAX_BLOCK_WORDS", max_block_words)
    assert expected and rows(job()) == [
        pytest.approx(row, abs=1e-12) for row in expected
    ]


def test_topic_model_iterations_do_not_shuffle_lines_above_broadcast_limit(
    spark, limit_broadcasts
):
    limit_broadcasts(0)
    lines_df = create_random_lines_df(spark, 4_000, 8, 20)
    shuffled_rows = count_shuffled_rows(
        spark, lambda: fit_topic_model(lines_df, NO_STOP_WORDS, topics=3, steps=2)
    )
    assert 0 < shuffled_rows < 3 * 4_000


def test_topic_model_is_block_size_invariant(spark, monkeypatch):
    lines_df = create_lines_df(spark, FEW_LINES)
    assert_block_size_invariant(
        monkeypatch, lambda: fit_topic_model(lines_df, NO_STOP_WORDS, 2, 2), 3
    )


def test_cooccurrence_does_not_shuffle_individual_word_pairs(spark):
    lines_df = create_random_lines_df(spark, 300, 40, 2_000)
    shuffled_rows = count_shuffled_rows(
        spark, lambda: rank_cooccurring_words(lines_df, NO_STOP_WORDS, min_lines=3)
    )
    # The input contains 234,000 word pairs.
    assert 0 < shuffled_rows < 40_000


def test_k_means_iterations_do_not_shuffle_lines_above_broadcast_limit(
    spark, limit_broadcasts, output
):
    limit_broadcasts(0)
    lines_df = create_random_lines_df(spark, 4_000, 4, 40)
    shuffled_rows = count_shuffled_rows(
        spark, lambda: cluster_lines(lines_df, output, NO_STOP_WORDS, clusters=3)
    )
    assert 0 < shuffled_rows < 3 * 4_000


def test_clustering_is_block_size_invariant(spark, monkeypatch, tmp_path_factory):
    def run_clustering():
        output = str(tmp_path_factory.mktemp("themes") / "output")
        return cluster_lines(
            create_lines_df(spark, FEW_LINES), output, NO_STOP_WORDS, 3, min_lines=2
        )

    assert_block_size_invariant(monkeypatch, run_clustering, 3)


def test_word_similarity_does_not_shuffle_individual_context_pairs(spark):
    lines_df = create_random_lines_df(spark, 1_000, 30, 600)
    shuffled_rows = count_shuffled_rows(
        spark, lambda: vectors.find_similar_words(lines_df, NO_STOP_WORDS)
    )
    # The input contains 57,000 (word, context) pairs.
    assert 0 < shuffled_rows < 25_000


def test_word_similarity_is_block_size_invariant(spark, monkeypatch):
    lines_df = create_random_lines_df(spark, 60, 6, 15)
    assert_block_size_invariant(
        monkeypatch, lambda: vectors.find_similar_words(lines_df, NO_STOP_WORDS), 300
    )


def test_batched_top_k_dot_products_match_brute_force(monkeypatch):
    monkeypatch.setattr(vectors, "SCORES_AT_ONCE", 120)
    queries, candidates = np.random.default_rng(0).normal(size=(2, 50, 5))
    top_indices, scores = vectors._top_k_dot_products(queries, candidates, 4)
    np.testing.assert_array_equal(
        np.sort(top_indices), np.sort(np.argsort(queries @ candidates.T)[:, -4:])
    )
    np.testing.assert_allclose(
        scores, np.take_along_axis(queries @ candidates.T, top_indices, axis=1)
    )


def test_page_rank_iterations_do_not_shuffle_per_word_rows(spark):
    tree_edges = [(WORDS[i // 3], WORDS[i], 1 + i % 4) for i in range(1, 2_000)]
    # Add enough edges to spread the work across multiple tasks.
    bipartite_edges = [
        (word, partner, 1) for word, partner in product(WORDS[:10], WORDS[2_000:12_000])
    ]
    edges_df = spark.createDataFrame(
        tree_edges + bipartite_edges, "word STRING, partner STRING, weight BIGINT"
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: page_rank(edges_df))
        < 3 * len(tree_edges + bipartite_edges)
    )

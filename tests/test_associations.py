"""Check co-occurrence and graph algorithms against brute force, including large-input paths."""

import random
from collections import Counter
from itertools import combinations, pairwise, product
from string import ascii_lowercase

import numpy as np
import pytest

from tests.support import (
    assert_matches_definition,
    get_executed_plan_nodes,
    create_lines_df,
    reference_corpus,
    rows,
)
from wordtide.operators import cooccurrence, graph, long_lines, page_rank
from wordtide.operators.graph import (
    connected_components,
    find_roots,
    find_nearest_seeds,
)
from wordtide.operators.word_set import NO_STOP_WORDS
from wordtide.plans.associations.companions import (
    frequent_word_sets,
    rank_cooccurring_words,
    related_words,
)
from wordtide.plans.associations.networks import central_words, story_word_groups


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "word STRING, partner STRING")


@pytest.mark.parametrize(
    "query", [related_words, frequent_word_sets, story_word_groups]
)
@pytest.mark.parametrize("tile_load", [200, 2_000], ids=["sliced", "whole"])
def test_counts_are_exact_for_lines_split_across_tiles(
    spark, odd_dir, monkeypatch, query, tile_load
):
    monkeypatch.setattr(cooccurrence, "MAX_SHORT_WORDS", 5)
    monkeypatch.setattr(cooccurrence, "TILE_LOAD", tile_load)
    monkeypatch.setattr(long_lines, "PAIRS_AT_ONCE", 50)
    assert_matches_definition(query(spark, odd_dir), query, odd_dir)


def test_articles_are_shuffled_per_block_not_per_pair(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_LOAD", 2_500)
    words = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    articles = [random.Random(seed).sample(words, 3_000) for seed in range(6)]
    word_sets_df = cooccurrence.word_sets(
        create_lines_df(spark, map(" ".join, articles)), NO_STOP_WORDS
    )
    pairs_df = cooccurrence.Cooccurrence(word_sets_df, 1)._count_pairs(
        lambda pair_count, *_: pair_count >= 3
    )
    exchanges = [
        node
        for node in get_executed_plan_nodes(pairs_df)
        if node.nodeName() == "Exchange"
    ]
    shuffle_bytes = sum(
        node.metrics().apply("shuffleBytesWritten").value() for node in exchanges
    )

    # 18,000 words are replicated to 15 tiles each. Shuffling their 27M pairs would cost 100x more.
    assert 0 < shuffle_bytes < 18_000 * 15 * 16
    intersections = (set(a) & set(b) & set(c) for a, b, c in combinations(articles, 3))
    assert pairs_df.count() == len(
        {
            pair
            for shared_words in intersections
            for pair in combinations(sorted(shared_words), 2)
        }
    )


def test_very_long_line_is_counted_without_generating_all_pairs(spark):
    words = ["".join(letters) for letters in product(ascii_lowercase, repeat=4)][
        :60_000
    ]
    two_word_lines = [f"{a} {b}" for a, b in zip(words[::2], words[1::2], strict=True)]
    lines = create_lines_df(
        spark, [*two_word_lines, " ".join(words), " ".join(words[2:])]
    )
    ranked_df = rank_cooccurring_words(lines, NO_STOP_WORDS, min_lines=3)
    assert rows(ranked_df) == [
        (word, 1, words[i ^ 1], 3, 1.0) for i, word in enumerate(words) if i >= 2
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [f"c{i:05d}" for i in range(20_000)]
    chain[-500:] = random.Random(5).sample(chain[-500:], 500)
    spokes = [f"s{i:03d}" for i in range(200)]
    edges = [
        *pairwise(chain),
        *(("zhub", spoke) for spoke in spokes),
        ("y", "x"),
        ("x", "y"),
    ]
    assert dict(rows(connected_components(create_edges_df(spark, edges)))) == {
        **dict.fromkeys(chain, "c00000"),
        **dict.fromkeys([*spokes, "zhub"], "s000"),
        **dict.fromkeys("xy", "x"),
    }


@pytest.mark.parametrize("links_per_piece", [1, 100])
def test_finds_nearest_seed_and_breaks_ties_alphabetically(
    spark, monkeypatch, links_per_piece
):
    monkeypatch.setattr(graph, "LINKS_PER_PIECE", links_per_piece)
    edges_df = create_edges_df(spark, list(pairwise("zbcdaz")))
    seeds_df = spark.createDataFrame(
        [(1, "z"), (1, "a"), (2, "lone")], "term_id INT, word STRING"
    )
    assert rows(find_nearest_seeds(edges_df, seeds_df, "term_id")) == [
        (1, "a", 0, "a"),
        (1, "b", 1, "z"),
        (1, "c", 2, "a"),
        (1, "d", 1, "a"),
        (1, "z", 0, "z"),
        (2, "lone", 0, "lone"),
    ]


def test_find_roots_follows_parent_chain(spark):
    children_df = create_edges_df(spark, list(pairwise(ascii_lowercase))).toDF(
        "word", "parent_word"
    )
    assert rows(find_roots(children_df).select("word", "root_word", "hops")) == [
        (word, "z", 25 - i) for i, word in enumerate(ascii_lowercase[:-1])
    ]


def assert_page_rank(result_df, data_dir):
    pairs = (
        pair for row in reference_corpus(data_dir) for pair in pairwise(row["kept"])
    )
    weights = Counter(edge for a, b in pairs if a != b for edge in [(a, b), (b, a)])
    degrees = Counter(word for word, _ in weights)
    actual = rows(result_df)
    assert [row[:2] for row in actual] == sorted(degrees.items())
    if weights:
        source, target = np.unique(
            np.array(list(weights), object), return_inverse=True
        )[1].T
        transition_probs = np.array(list(weights.values()))
        transition_probs = (
            transition_probs / np.bincount(source, transition_probs)[source]
        )
        scores = np.ones(len(degrees))
        for _ in range(250):
            scores = 0.15 + 0.85 * np.bincount(
                target, transition_probs * scores[source]
            )
        np.testing.assert_allclose([score for *_, score in actual], scores, rtol=2e-8)


def test_page_rank_matches_reference_power_iteration(spark, data_dir):
    assert_page_rank(central_words(spark, data_dir), data_dir)


def test_page_rank_is_unchanged_when_high_degree_nodes_are_split(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(page_rank, "MAX_LINKS_PER_SLICE", 20)
    assert_page_rank(central_words(spark, odd_dir), odd_dir)

"""Tests that models recover known structure in synthetic data and generalize to held-out lines."""

import random
from collections import Counter
from itertools import batched

import numpy as np
import pytest

from tests.odd_tables import VOCABULARY
from tests.support import create_lines_df, reference_corpus, rows, summary
from wordtide.operators.word_set import NO_STOP_WORDS
from wordtide.plans.models import vectors
from wordtide.plans.models.dating import (
    predict_years,
    guess_line_years,
    train_and_predict_years,
)
from wordtide.plans.models.themes import (
    predict_clusters,
    cluster_headlines,
    cluster_lines,
)
from wordtide.plans.models.topics import fit_topic_model, topics_by_year
from wordtide.sources.tables import read_corpus

TOPIC_WORDS = {2008: VOCABULARY[:15], 2009: VOCABULARY[15:30], 2010: VOCABULARY[30:45]}
TOPIC_BY_WORD = {word: year for year, words in TOPIC_WORDS.items() for word in words}


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic lines with a disjoint vocabulary for each year."""
    rng = random.Random(2)
    texts = [
        f"{y} {' '.join(rng.sample(TOPIC_WORDS[y], 6))}"
        for _ in range(600)
        for y in TOPIC_WORDS
    ]
    return create_lines_df(spark, [*texts, None, "2011 123"])


@pytest.mark.parametrize(
    "query",
    [guess_line_years, cluster_headlines, topics_by_year, vectors.similar_words],
)
def test_empty_input_returns_no_rows_with_same_schema(spark, empty_dir, odd_dir, query):
    empty_df = query(spark, empty_dir)
    non_empty_df = query(spark, odd_dir)
    assert empty_df.collect() == [] and non_empty_df.collect() != []
    assert empty_df.dtypes == non_empty_df.dtypes


def test_year_predictions_beat_majority_baseline_on_held_out_lines(
    spark, larger_sample_dir, output
):
    corpus = [
        row for row in reference_corpus(larger_sample_dir, distinct=True) if row["kept"]
    ]
    predictions = rows(guess_line_years(spark, larger_sample_dir, output))
    assert [row[:2] for row in predictions] == sorted(
        (row["line_id"], row["year"]) for row in corpus
    )
    assert all(
        2008 <= predicted <= 2016 and 0 < confidence <= 1
        for *_, predicted, confidence in predictions
    )

    labelled = [
        (year, predicted, confidence)
        for _, year, predicted, confidence in predictions
        if year
    ]
    accuracy = np.mean([year == predicted for year, predicted, _ in labelled])
    assert accuracy > 2.5 * max(Counter(year for year, *_ in labelled).values()) / len(
        labelled
    )
    assert np.mean([confidence for *_, confidence in labelled]) == pytest.approx(
        accuracy, abs=0.1
    )
    assert summary(output) == {
        "held_out_lines": len(labelled),
        "accuracy": pytest.approx(accuracy),
    }


def test_no_label_leakage_from_line_or_its_duplicates(spark, output):
    texts = [f"{2008 + i % 2} {word}" for i, word in enumerate(VOCABULARY)] * 30
    train_and_predict_years(create_lines_df(spark, texts), output, NO_STOP_WORDS)
    assert summary(output)["accuracy"] < 0.6


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["a"], [(None, None)]),
        (["2009 a", "b"], [(None, None), (2009, 1.0)]),
        (["2009 a", "2010 a"], [(2010, 1.0), (2009, 1.0)]),
    ],
)
def test_prediction_is_null_only_without_training_data(spark, output, texts, expected):
    predictions_df = train_and_predict_years(
        create_lines_df(spark, texts), output, NO_STOP_WORDS
    )
    assert [row[2:] for row in rows(predictions_df)] == expected


def test_saved_model_predicts_years_for_new_lines(spark, planted, output):
    train_and_predict_years(planted, output, NO_STOP_WORDS)
    new_lines_df = create_lines_df(
        spark, [f"2016 {words[0]} unheard" for words in TOPIC_WORDS.values()]
    )
    predictions = rows(predict_years(new_lines_df, NO_STOP_WORDS, f"{output}/model"))
    assert [predicted for _, predicted, _ in predictions] == list(TOPIC_WORDS)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_clusters_are_a_converged_k_means_solution(spark, request, folder, output):
    data_dir = request.getfixturevalue(folder)
    corpus = sorted(
        reference_corpus(data_dir, distinct=True), key=lambda row: row["line_id"]
    )
    doc_freq = Counter(word for row in corpus for word in set(row["kept"]))
    vocabulary = [word for word, line_cnt in doc_freq.items() if line_cnt >= 5]
    counts = np.array(
        [[row["kept"].count(word) for word in vocabulary] for row in corpus]
    )
    has_words = counts.any(axis=1)
    points = counts[has_words] / np.linalg.norm(
        counts[has_words], axis=1, keepdims=True
    )

    actual = rows(cluster_headlines(spark, data_dir, output))
    line_ids, clusters, distances = map(np.array, zip(*actual))
    assert list(line_ids) == [
        row["line_id"] for row, included in zip(corpus, has_words) if included
    ]
    cluster_ids, cluster_idx = np.unique(clusters, return_inverse=True)
    assert list(cluster_ids) == list(range(20))
    centroid_dists = np.array(
        [((points - points[clusters == c].mean(0)) ** 2).sum(1) for c in cluster_ids]
    ).T
    np.testing.assert_allclose(
        distances, centroid_dists[np.arange(len(cluster_idx)), cluster_idx], atol=1e-9
    )
    assert np.mean(distances <= centroid_dists.min(axis=1) + 1e-9) >= 0.98
    assert distances.sum() < 0.9 * ((points - points.mean(0)) ** 2).sum()
    point_keys = [point.round(9).tobytes() for point in points]
    assert len(set(zip(point_keys, clusters))) == len(set(point_keys))

    cluster_summary_df = spark.read.parquet(f"{output}/clusters").where("rank = 1")
    assert dict(rows(cluster_summary_df.select("cluster_id", "line_cnt"))) == Counter(
        clusters.tolist()
    )
    predictions = rows(
        predict_clusters(*read_corpus(spark, data_dir), f"{output}/centres")
    )
    np.testing.assert_allclose(
        [row[2] for row in predictions], centroid_dists.min(axis=1), atol=1e-9
    )


def test_repeated_phrase_forms_one_cluster_and_no_cluster_is_empty(spark, output):
    lines_df = create_lines_df(
        spark, 20 * ["prime minister"] + 10 * ["storm"] + 5 * ["market"]
    )
    clustered_df = cluster_lines(lines_df, output, NO_STOP_WORDS, clusters=3)
    assert sorted(
        size for _, size in rows(clustered_df.groupBy("cluster_id").count())
    ) == [5, 10, 20]


def test_topic_model_recovers_synthetic_topics(planted):
    topics = fit_topic_model(planted, NO_STOP_WORDS, topics=6).toPandas()
    assert topics.groupby("year")["share"].sum().tolist() == pytest.approx(
        [1] * len(TOPIC_WORDS)
    )
    matches_year = [
        {TOPIC_BY_WORD[word] for word in words.split()} == {year}
        for year, words in zip(topics["year"], topics["leading_words"], strict=True)
    ]
    shares = topics[matches_year].groupby("year")["share"].sum()
    assert len(shares) == len(TOPIC_WORDS) and shares.min() > 0.75


def test_nearest_neighbours_belong_to_same_topic(planted):
    neighbours = rows(vectors.find_similar_words(planted, NO_STOP_WORDS))
    assert len(neighbours) == 10 * len(TOPIC_BY_WORD)
    assert (
        np.mean(
            [
                TOPIC_BY_WORD[word] == TOPIC_BY_WORD[neighbour]
                for word, _, neighbour, _ in neighbours
            ]
        )
        > 0.95
    )


@pytest.fixture(scope="module")
def with_a_rare_theme(spark):
    """Return a corpus of over a million tokens in which each 2010 word occurs only ten times."""
    rng = random.Random(3)
    rare_words = TOPIC_WORDS[2010]
    texts = [
        f"{y} {' '.join(rng.sample(TOPIC_WORDS[y], 14))}" for y in 40_000 * [2008, 2009]
    ]
    for _ in range(10):
        texts += [
            f"2010 {' '.join(batch)}"
            for batch in batched(rng.sample(rare_words, len(rare_words)), 5)
        ]
    return create_lines_df(spark, texts).repartition(8).persist()


def test_topic_model_recovers_rare_topic_in_imbalanced_corpus(with_a_rare_theme):
    topics_df = fit_topic_model(with_a_rare_theme, NO_STOP_WORDS, topics=4, steps=3)
    rare_year_topics = topics_df.where("year = 2010").collect()
    matching_topics = [
        row
        for row in rare_year_topics
        if set(row.leading_words.split()) <= set(TOPIC_WORDS[2010])
    ]
    assert sum(row.share for row in matching_topics) > 0.9


def test_finds_neighbours_of_rare_words_in_imbalanced_corpus(with_a_rare_theme):
    neighbours = rows(
        vectors.find_similar_words(with_a_rare_theme, NO_STOP_WORDS, min_count=10)
    )
    neighbour_topics = [
        TOPIC_BY_WORD[neighbour]
        for word, _, neighbour, _ in neighbours
        if TOPIC_BY_WORD[word] == 2010
    ]
    assert neighbour_topics == 150 * [2010]


@pytest.mark.parametrize("size", [1, 3, 40])
def test_neighbours_match_brute_force_search(spark, monkeypatch, size):
    monkeypatch.setattr(vectors, "WORDS_PER_BLOCK", 7)
    words = VOCABULARY[:size]
    embeddings = np.random.default_rng(0).normal(size=(size, 5))
    vectors_df = spark.createDataFrame(
        zip(words, embeddings.tolist()), "word STRING, vector ARRAY<DOUBLE>"
    )
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    assert rows(vectors.rank_neighbours(vectors_df, k=4)) == [
        (
            words[i],
            rank,
            words[j],
            pytest.approx(unit_vectors[i] @ unit_vectors[j], abs=1e-5),
        )
        for i in np.argsort(words)
        for rank, j in enumerate(
            np.argsort(-unit_vectors @ unit_vectors[i])[1:5], start=1
        )
    ]

"""Fit a topic model by expectation-maximisation over the full corpus.

Headlines are short, so each is assumed to have one topic (a mixture of multinomials; Nigam et al.,
2000). The model is the expected word-topic counts, sharded with `WordBlocks`. A line's topic
probabilities are used in the block where they are computed, and are never shuffled.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    posexplode,
    rint,
    sort_array,
    struct,
)

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.operators.ranking import top_k
from wordtide.operators.tokens import postings, build_word_bags
from wordtide.operators.word_blocks import Block, StepValues, build_bag_blocks
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import extract_year
from wordtide.session import checkpoint
from wordtide.sources.tables import read_corpus

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = "year INT, topic_id INT, share DOUBLE, leading_words STRING"
YEAR_SUMS_SCHEMA = "year INT, topic_id INT, chances DOUBLE, lines BIGINT"
TOP_WORDS_PER_TOPIC = 10

# Smoothing count added to each word, spread over all topics, to limit the influence of rare words.
PRIOR_PSEUDOCOUNT = 10
# Longer lines are downweighted to this many words, so a pasted article is weighted like a headline.
HEADLINE_WORDS = 12
# Number of most frequent words to consider as anchors for initializing the topics.
ANCHOR_CANDIDATES = 300


def fit_topic_model(
    lines: DataFrame,
    stop_words: WordSet,
    topics: int = 20,
    steps: int = 6,
    years: YearRange = NEWS_YEARS,
) -> DataFrame:
    """Fit the model and return ``(year, topic_id, share, leading_words)``.

    ``share`` is the topic's mean probability over the year's distinct lines that have words after
    filtering, so each year's shares sum to 1. Fewer than ``topics`` topics are returned only if
    the vocabulary has fewer words than that.
    """
    spark = lines.sparkSession
    bags = build_word_bags(extract_year(lines, years), stop_words, keep=["year"])
    line_count = bags.count()
    if not line_count:
        return spark.createDataFrame([], RESULT_SCHEMA)
    anchors = _select_anchor_words(bags, line_count, topics)
    anchor_flags = array(*(array_contains("words", anchor) for anchor in anchors))
    with build_bag_blocks(bags.withColumn("holds", anchor_flags)) as blocks:
        topic_counts = blocks.in_blocks(_init_topic_counts)
        for _ in range(steps - 1):
            topic_counts = blocks.in_blocks(
                _update_topic_counts, blocks.in_shards(_log_lifts, topic_counts)
            )
        topic_counts = checkpoint(topic_counts)
        shares = checkpoint(
            blocks.block_rows(
                _sum_probabilities_by_year,
                blocks.in_shards(_log_lifts, topic_counts),
                YEAR_SUMS_SCHEMA,
            )
            .filter("year IS NOT NULL")
            .groupBy("year", "topic_id")
            .agg((F.sum("chances") / F.sum("lines")).alias("share"))
        )
        top_words = checkpoint(
            _top_words_per_topic(
                blocks.word_table(topic_counts).toDF("word", "per_topic")
            )
        )
    labelled_shares = shares.join(top_words, "topic_id")
    return labelled_shares.select("year", "topic_id", "share", "leading_words")


def _select_anchor_words(bags: DataFrame, line_count: int, topics: int) -> list[str]:
    """Greedily select one frequent word per topic, favouring dissimilar co-occurrence profiles."""
    doc_freqs = postings(bags).groupBy("word").agg(count("*").alias("cnt"))
    words = [
        row.word
        for row in sorted(top_k(doc_freqs, max(ANCHOR_CANDIDATES, topics)).collect())
    ]
    line_candidates = array_distinct(F.filter("words", lambda word: word.isin(words)))
    pair_counts = (
        bags.select(line_candidates.alias("held"))
        .withColumn("one", explode_outer("held"))
        .select("one", explode_outer("held").alias("other"))
        .groupBy("one", "other")
        .count()
    )
    left, right, counts = pair_counts.toArrow().drop_null().to_pydict().values()
    word_index = {word: i for i, word in enumerate(words)}
    cooccurrence = np.zeros((len(words), len(words)))
    cooccurrence[
        [word_index[word] for word in left], [word_index[word] for word in right]
    ] = counts

    frequency = cooccurrence.diagonal().copy()
    expected = np.outer(frequency, frequency) / line_count
    profiles = np.maximum(cooccurrence - expected, 0) / np.sqrt(expected)
    np.fill_diagonal(profiles, 0)
    np.fill_diagonal(profiles, np.maximum(profiles.max(axis=1), 1e-9))
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)

    selected, min_distances = [], np.ones(len(words))
    for _ in range(min(topics, len(words))):
        scores = np.sqrt(frequency) * min_distances**2
        scores[selected] = -1
        selected.append(int(scores.argmax()))
        min_distances = np.minimum(min_distances, 1 - profiles @ profiles[selected[-1]])
    return [words[i] for i in selected]


def _weights(block: Block) -> np.ndarray:
    counts = block.elements("counts")
    return (
        counts * np.minimum(1.0, HEADLINE_WORDS / block.sum_by_row(counts))[block.row]
    )


def _priors(sizes: np.ndarray) -> np.ndarray:
    return ((sizes + 1) / (sizes.sum() + len(sizes)))[:, None]


def _maximisation_step(block: Block, posteriors: np.ndarray) -> StepValues:
    """Compute the expected word-topic counts and each topic's total count (M-step)."""
    weights = _weights(block)
    topic_counts = np.stack(
        [block.sum_by_word(probs[block.row] * weights) for probs in posteriors]
    )
    return StepValues(topic_counts, topic_counts.sum(axis=1))


def _log_lifts(uses: StepValues) -> StepValues:
    """Compute the smoothed ``log(P(topic | word) / P(topic))`` and each topic's total count."""
    counts = uses.per_word
    lifts = (counts / _priors(uses.totals) + PRIOR_PSEUDOCOUNT) / (
        counts.sum(axis=0) + PRIOR_PSEUDOCOUNT
    )
    return StepValues(np.log(lifts), counts.sum(axis=1))


def _expectation_step(block: Block, lifts: StepValues) -> np.ndarray:
    """Compute the posterior probability of each topic for each line (E-step)."""
    weights = _weights(block)
    posteriors = np.empty((len(lifts.per_word), len(block.rows)))
    for topic, log_lift in enumerate(lifts.per_word):
        posteriors[topic] = np.exp(block.sum_by_row(log_lift[block.word] * weights))
    posteriors *= _priors(lifts.totals)
    posteriors /= posteriors.sum(axis=0)
    return posteriors


def _init_topic_counts(block: Block, _: None) -> StepValues:
    """Initialize each topic's counts from the lines that contain its anchor word."""
    return _maximisation_step(
        block, block.elements("holds").reshape(len(block.rows), -1).T
    )


def _update_topic_counts(block: Block, lifts: StepValues) -> StepValues:
    return _maximisation_step(block, _expectation_step(block, lifts))


def _sum_probabilities_by_year(block: Block, lifts: StepValues) -> pa.Table:
    """Return the summed probability per year and topic, with each year's line count."""
    years = (
        block.rows["year"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    year_codes = years.indices.to_numpy()
    sums = np.stack(
        [np.bincount(year_codes, probs) for probs in _expectation_step(block, lifts)]
    )
    topic, year = np.indices(sums.shape, np.int32).reshape(2, -1)
    columns = [
        years.dictionary.take(year),
        topic,
        sums.ravel(),
        np.bincount(year_codes)[year],
    ]
    return pa.table(columns, ["year", "topic_id", "chances", "lines"])


def _with_total(df: DataFrame) -> DataFrame:
    """Add ``total``, the sum of ``per_topic``, using a generator so it is evaluated only once."""
    return df.selectExpr(
        "*", "explode(array(reduce(per_topic, 0D, (a, b) -> a + b))) AS total"
    )


def _top_words_per_topic(uses: DataFrame) -> DataFrame:
    """Return each topic's top words by count, weighted by the topic's share of the word's total."""
    exploded = _with_total(uses).select(
        "*", posexplode("per_topic").alias("topic_id", "uses")
    )
    relevance = rint(1e6 * col("uses") ** 2 / (col("total") + PRIOR_PSEUDOCOUNT))
    scored = exploded.select("topic_id", "word", relevance.alias("relevance"))
    top_words = top_k(
        scored, TOP_WORDS_PER_TOPIC, ["topic_id"], [desc("relevance"), "word"]
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic_id").agg(
        array_join(sorted_words, " ").alias("leading_words")
    )


def topics_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every year as a mixture of 20 learned topics, each labelled with its top words.

    Returns ``(year, topic_id, share, leading_words)``.
    """
    return fit_topic_model(*read_corpus(spark, data_dir))

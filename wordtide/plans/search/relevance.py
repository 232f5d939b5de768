"""Relevance scoring: TF-IDF keyword extraction and BM25 search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log

from wordtide.functions.text import length_or_zero
from wordtide.operators.joins import Lookup, broadcast_if_small
from wordtide.operators.ranking import score_order, top_k
from wordtide.operators.tokens import (
    deduplicate_lines,
    kept_tokens,
    postings,
    with_filtered_words,
    build_word_bags,
)
from wordtide.operators.word_set import WordSet
from wordtide.session import checkpoint, run_concurrently
from wordtide.sources.tables import read_corpus, read_table

# Standard BM25 defaults: k1 controls term frequency saturation, b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def compute_document_frequencies(term_freqs: DataFrame) -> Lookup:
    """Count the lines containing each word as ``df``. Expects one row per line and word."""
    return Lookup.of(
        term_freqs.groupBy("word").agg(count("*").alias("df")), ["word"], "df"
    )


def rank_keywords(lines: DataFrame, stop_words: WordSet, k: int = 3) -> DataFrame:
    """Return the top ``k`` words per line by TF-IDF, computed as ``cnt * ln(line_count / df)``."""
    word_bags = build_word_bags(lines, stop_words)
    term_freqs = postings(word_bags)
    doc_freqs, line_count = run_concurrently(
        lines.sparkSession,
        lambda: compute_document_frequencies(term_freqs),
        word_bags.count,
    )
    score = col("cnt") * log(line_count / col("df"))
    scored_df = doc_freqs.join(term_freqs).select(
        "line_id", "word", "cnt", score.alias("score")
    )
    return top_k(scored_df, k, ["line_id"], score_order("score", "word"))


def search(
    lines: DataFrame, stop_words: WordSet, terms: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` lines with the highest BM25 score for each ``(term_id, term)``.

    The text is scanned once, retaining only each line's length and the words that match a query.
    """
    query_tokens = kept_tokens(
        terms.select("term_id", "term"), stop_words, col="term"
    ).distinct()
    tokenized_df = with_filtered_words(lines, stop_words).withColumn(
        "length", length_or_zero("words")
    )
    pruned_df = (
        WordSet(query_tokens)
        .keep_in_arrays(tokenized_df)
        .select("line_id", "length", "words")
    )
    pruned_df = checkpoint(deduplicate_lines(pruned_df)).filter("length > 0")

    term_freqs = (
        pruned_df.select("line_id", "length", explode("words").alias("word"))
        .groupBy("line_id", "length", "word")
        .agg(count("*").alias("tf"))
    )
    doc_freqs, (line_count, mean_length) = run_concurrently(
        lines.sparkSession,
        lambda: compute_document_frequencies(term_freqs),
        pruned_df.agg(count("*"), F.sum("length") / count("*")).first,
    )
    tf, doc_freq = col("tf"), col("df")
    idf = log(1 + (line_count - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = 1 - BM25_B + BM25_B * col("length") / lit(mean_length)
    weight = idf * tf * (BM25_K1 + 1) / (tf + BM25_K1 * length_norm)
    scores = (
        doc_freqs.join(term_freqs)
        .join(broadcast_if_small(query_tokens), "word")
        .groupBy("term_id", "line_id")
        .agg(F.sum(weight).alias("score"))
    )
    return top_k(scores, k, ["term_id"], score_order("score", "line_id"))


def headline_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three keywords per headline by TF-IDF.

    Returns ``(line_id, rank, word, cnt, score)``.
    """
    return rank_keywords(*read_corpus(spark, data_dir))


def search_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most relevant lines for each watch term by BM25.

    Returns ``(term_id, rank, line_id, score)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    return search(lines, stop_words, read_table(spark, data_dir, "watch_terms"))

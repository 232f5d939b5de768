"""Word graph analysis: centrality, connected components and term expansion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, get, greatest, least

from wordtide.operators.cooccurrence import Cooccurrence, word_sets
from wordtide.operators.graph import connected_components, find_nearest_seeds
from wordtide.operators.joins import Lookup, broadcast_if_small
from wordtide.operators.page_rank import page_rank
from wordtide.operators.tokens import explode_words, kept_tokens, with_filtered_words
from wordtide.operators.word_set import WordSet
from wordtide.sources.tables import read_corpus, read_table


def build_adjacency_edges(lines: DataFrame, stop_words: WordSet) -> DataFrame:
    """Build edges between distinct words, weighted by adjacency count after stop word removal."""
    endpoints = ["word", "partner"]
    return (
        explode_words(with_filtered_words(lines, stop_words))
        .withColumn("partner", get("words", col("pos") + 1))
        .filter(col("word") != col("partner"))
        .groupBy(least(*endpoints).alias("word"), greatest(*endpoints).alias("partner"))
        .agg(count("*").alias("weight"))
    )


def build_cooccurrence_edges(
    sets: DataFrame, inverse_min_jaccard: int, min_shared: int = 3
) -> DataFrame:
    """Build edges between words that co-occur in at least ``min_shared`` lines.

    Each pair must also have a Jaccard similarity of at least ``1 / inverse_min_jaccard``.
    """

    def is_edge(
        shared_lines: Column, word_lines: Column, partner_lines: Column
    ) -> Column:
        union_size = word_lines + partner_lines - shared_lines
        return (shared_lines >= min_shared) & (
            shared_lines * inverse_min_jaccard >= union_size
        )

    return Cooccurrence(sets, min_shared).pairs(is_edge).select("word", "partner")


def group_story_words(
    lines: DataFrame, stop_words: WordSet, inverse_min_jaccard: int = 5
) -> DataFrame:
    """Group words by connected component of the co-occurrence graph.

    Returns ``(word, group_word, group_size)``.
    """
    edges = build_cooccurrence_edges(word_sets(lines, stop_words), inverse_min_jaccard)
    components = connected_components(edges).withColumnRenamed(
        "component", "group_word"
    )
    sizes = components.groupBy("group_word").agg(count("*").alias("group_size"))
    grouped = Lookup.of(sizes, ["group_word"], "group_size").join(components)
    return grouped.select("word", "group_word", "group_size")


def expand_terms(
    lines: DataFrame,
    stop_words: WordSet,
    terms: DataFrame,
    inverse_min_jaccard: int = 10,
) -> DataFrame:
    """Find all words reachable from each term in the co-occurrence graph.

    A term's seeds are its non-stop words that occur in at least one line.

    Returns ``(term_id, word, hops, seed_word)``.
    """
    sets = word_sets(lines, stop_words)
    term_words = broadcast_if_small(
        kept_tokens(terms.select("term_id", "term"), stop_words, col="term")
    )
    seeds = (
        sets.select(explode("words").alias("word")).join(term_words, "word").distinct()
    )
    return find_nearest_seeds(
        build_cooccurrence_edges(sets, inverse_min_jaccard), seeds, "term_id"
    )


def central_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by their PageRank in the word adjacency graph.

    Returns ``(word, neighbour_cnt, score)``.
    """
    return page_rank(build_adjacency_edges(*read_corpus(spark, data_dir)))


def story_word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster strongly co-occurring words into groups that usually represent one story or name.

    Returns ``(word, group_word, group_size)``.
    """
    return group_story_words(*read_corpus(spark, data_dir))


def expand_watch_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each watch term to all words reachable from it in the co-occurrence graph.

    Returns ``(term_id, word, hops, seed_word)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    return expand_terms(lines, stop_words, read_table(spark, data_dir, "watch_terms"))

"""Word co-occurrence in headlines. Each line is treated as an unordered set of non-stop words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, lit, sort_array

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.operators.cooccurrence import Cooccurrence, word_sets
from wordtide.operators.word_set import WordSet
from wordtide.sources.tables import read_corpus


def rank_cooccurring_words(
    lines: DataFrame,
    stop_words: WordSet,
    k: int = 10,
    min_lines: int = 10,
    min_shared: int = 3,
) -> DataFrame:
    """Return each word's top ``k`` co-occurring words by Jaccard similarity of their line sets.

    Only words that occur in at least ``min_lines`` lines are considered.
    """
    partners = Cooccurrence(word_sets(lines, stop_words), min_lines).best_partners(
        k, min_shared
    )
    return partners.select("word", "rank", "partner", "shared_lines", "jaccard")


def find_frequent_itemsets(
    lines: DataFrame,
    stop_words: WordSet,
    min_lines: int = 3,
    inverse_min_support: int = 2000,
) -> DataFrame:
    """Find the word pairs and triples that meet the minimum support.

    An itemset must occur in at least ``min_lines`` lines and at least ``1 / inverse_min_support``
    of all lines. ``lift`` is the ratio of its line count to the count expected if its words were
    independent. As in Apriori, only frequent words are paired and only frequent pairs are extended.
    """
    transactions = word_sets(lines, stop_words)
    (total_lines,) = transactions.agg(coalesce_to_zero(F.sum("copies"))).first()
    min_count = max(min_lines, math.ceil(total_lines / inverse_min_support))

    cooccurrence = Cooccurrence(transactions, min_count)
    pairs = cooccurrence.pairs(lambda shared_lines, *_: shared_lines >= min_count)
    triples = cooccurrence.triples(pairs, min_count)

    def summarize(itemsets: DataFrame, *word_cols: str) -> DataFrame:
        lift = F.col("shared_lines") / total_lines
        for col in word_cols:
            lift /= F.col(f"{col}_lines") / total_lines
        return itemsets.select(
            array_join(sort_array(array(*word_cols)), " ").alias("word_set"),
            lit(len(word_cols)).alias("set_size"),
            F.col("shared_lines").alias("line_cnt"),
            lift.alias("lift"),
        )

    return summarize(pairs, "word", "partner").union(
        summarize(triples, "word", "partner", "third")
    )


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build "see also" lists of each word's top ten co-occurring words by Jaccard similarity.

    Returns ``(word, rank, partner, shared_lines, jaccard)``.
    """
    return rank_cooccurring_words(*read_corpus(spark, data_dir))


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two and three words from the headlines.

    Returns ``(word_set, set_size, line_cnt, lift)``.
    """
    return find_frequent_itemsets(*read_corpus(spark, data_dir))

"""Word rankings for any table with a text column, such as long documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    count_if,
    posexplode,
)

from wordtide.functions.text import folded_words, group_label
from wordtide.operators.ranking import REPORT_SIZE, top_k
from wordtide.operators.word_set import NO_STOP_WORDS, WordSet
from wordtide.sources.tables import read_table


def rank_documents(
    df: DataFrame,
    text: str,
    group: str,
    stop_words: WordSet = NO_STOP_WORDS,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return the top ``k`` lowercased words per group, with their document frequency ``doc_cnt``.

    Each document emits all its tokens followed by its distinct tokens, so term and document
    frequency are both simple counts that can be partially aggregated before a single shuffle.
    """
    words = col("words")
    tokens = df.select(group_label(group), folded_words(text).alias("words")).select(
        group,
        array_size(words).alias("length"),
        posexplode(concat(words, array_distinct(words))).alias("pos", "word"),
    )
    is_occurrence = col("pos") < col("length")
    counts = (
        stop_words.drop_from(tokens)
        .groupBy(group, "word")
        .agg(
            count_if(is_occurrence).alias("cnt"),
            count_if(~is_occurrence).alias("doc_cnt"),
        )
    )
    return top_k(counts, k, [group])


def document_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most frequent document words per language, without removing stop words.

    Returns ``(lang, rank, word, cnt, doc_cnt)``.
    """
    return rank_documents(
        read_table(spark, data_dir, "documents"), text="text", group="lang"
    )

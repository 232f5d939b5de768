"""Match watchlist words and phrases against lines.

Terms are matched with a hash join on their first word, so the work per line does not grow with the
number of terms. Stop words are not removed, and a term without words matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode_outer,
    when,
)

from wordtide.functions.text import folded_words, length_or_zero
from wordtide.operators.joins import broadcast_if_small


def term_phrases(terms: DataFrame) -> DataFrame:
    """Convert ``(term_id, term)`` rows to ``(term_id, word, phrase, phrase_len)``.

    ``word`` is the term's first word and serves as the join key. Terms without words are dropped.
    """
    words = folded_words("term")
    phrases = terms.filter(array_size(words) > 0).select(
        "term_id",
        get(words, 0).alias("word"),
        array_join(words, " ").alias("phrase"),
        array_size(words).alias("phrase_len"),
    )
    return broadcast_if_small(phrases)


def count_term_matches(
    lines: DataFrame, phrases: DataFrame, group_col: str
) -> DataFrame:
    """Count phrase matches, including overlapping ones, as ``(group_col, term_id, cnt)``.

    Each group also gets a row with a null ``term_id`` that holds its total word count. To avoid a
    second pass, each line is prefixed with an empty sentinel token, which matches no term and
    contributes the line's word count.
    """
    words = concat(array(lit("")), coalesce(folded_words("line"), array()))
    tokens = lines.select(group_col, words.alias("words")).select(
        "*", posexplode_outer("words").alias("pos", "word")
    )
    ngram = array_join(F.slice("words", col("pos") + 1, col("phrase_len")), " ")
    is_sentinel = col("pos") == 0
    return (
        tokens.join(phrases, "word", "left")
        .filter(is_sentinel | (ngram == col("phrase")))
        .groupBy(group_col, "term_id")
        .agg(
            F.sum(when(is_sentinel, length_or_zero("words") - 1).otherwise(1)).alias(
                "cnt"
            )
        )
    )


def term_mentions(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per line and distinct matching ``term_id``. Also supports streaming input."""

    def pad_with_spaces(text: Column | str) -> Column:
        return concat(lit(" "), text, lit(" "))

    other_cols = [name for name in lines.columns if name != "line"]
    return (
        lines.select(*other_cols, folded_words("line").alias("words"))
        .withColumn("text", pad_with_spaces(array_join("words", " ")))
        .withColumn("word", explode(array_distinct("words")))
        .join(phrases, "word")
        .filter(col("text").contains(pad_with_spaces("phrase")))
        .select(*other_cols, "term_id")
    )

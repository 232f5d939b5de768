"""N-grams and collocations. Adjacent words come from each line's token array, avoiding a window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, desc, explode, get, lit, log2

from wordtide.functions.numbers import exact_product
from wordtide.functions.text import folded_words
from wordtide.operators.joins import build_totals_lookup
from wordtide.operators.ranking import REPORT_SIZE, top_k
from wordtide.operators.tokens import explode_words
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import lines_with_year
from wordtide.session import checkpoint, run_concurrently
from wordtide.sources.tables import read_corpus


def find_phrases(
    lines: DataFrame, stop_words: WordSet, lengths: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram whose ``first_word`` and ``last_word`` are not stop words.

    Each ``phrase`` has ``phrase_len`` words. Inner words may be stop words, and phrases may span
    punctuation and overlap.
    """
    starts = stop_words.drop_from(
        explode_words(lines.withColumn("words", folded_words("line")))
    )
    pos = col("pos")
    phrase_len = col("phrase_len")
    ngrams = (
        starts.withColumn("phrase_len", explode(lit(list(lengths))))
        .withColumn("last_word", get("words", pos + phrase_len - 1))
        .filter(col("last_word").isNotNull())
        .withColumn("phrase", array_join(F.slice("words", pos + 1, phrase_len), " "))
    )
    phrases = stop_words.drop_from(ngrams.drop("line", "words", "pos"), "last_word")
    return phrases.withColumnRenamed("word", "first_word")


def rank_phrases(
    lines: DataFrame,
    stop_words: WordSet,
    lengths: Sequence[int] = (2, 3),
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return the ``k`` most frequent phrases for each year and phrase length."""
    group_cols = ["year", "phrase_len"]
    phrases = find_phrases(lines_with_year(lines), stop_words, lengths)
    counts = phrases.groupBy(*group_cols, "phrase").agg(count("*").alias("cnt"))
    return top_k(counts, k, group_cols, [desc("cnt"), "phrase"])


def find_collocations(
    lines: DataFrame, stop_words: WordSet, min_count: int = 5, min_lift: int = 8
) -> DataFrame:
    """Return bigrams of non-stop words that meet ``min_count`` and ``min_lift``, with ``pmi``."""
    bigrams = checkpoint(
        find_phrases(lines, stop_words, lengths=[2])
        .groupBy("first_word", col("last_word").alias("second_word"))
        .agg(count("*").alias("cnt"))
    )
    first_totals, second_totals = run_concurrently(
        lines.sparkSession,
        lambda: build_totals_lookup(bigrams, "first_word", "as_first"),
        lambda: build_totals_lookup(bigrams, "second_word", "as_second"),
    )
    observed = exact_product(col("cnt"), first_totals.total_weight)
    expected = exact_product(col("as_first"), col("as_second"))
    pmi = log2(observed.cast("double") / expected.cast("double"))
    return (
        second_totals.join(first_totals.join(bigrams.filter(col("cnt") >= min_count)))
        .filter(observed >= expected * min_lift)
        .select("first_word", "second_word", "cnt", pmi.alias("pmi"))
    )


def top_phrases_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's top 100 bigrams and top 100 trigrams, which keep multi-word names intact.

    Returns ``(year, phrase_len, rank, phrase, cnt)``.
    """
    return rank_phrases(*read_corpus(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations: bigrams at least eight times as frequent as expected by chance.

    Returns ``(first_word, second_word, cnt, pmi)``.
    """
    return find_collocations(*read_corpus(spark, data_dir))

"""Pipeline steps from raw text to tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counts import count_kept_tokens
from wordtide.operators.tokens import (
    fold_case,
    kept_tokens,
    strip_non_letters,
    tokenize,
)
from wordtide.operators.years import extract_year
from wordtide.sources.tables import read_corpus, read_table


def folded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each headline to lowercase.

    Returns ``(line_id, line)``.
    """
    return fold_case(_read_headlines(spark, data_dir))


def letters_only_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace everything except ASCII letters in each headline with spaces.

    Returns ``(line_id, line)``.
    """
    return strip_non_letters(_read_headlines(spark, data_dir))


def words_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each headline, preserving case and stop words.

    Returns ``(line_id, word)``.
    """
    return tokenize(_read_headlines(spark, data_dir))


def leading_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's leading year, including years outside the reporting range.

    Returns ``(line_id, year)``.
    """
    return extract_year(_read_headlines(spark, data_dir)).drop("line")


def surviving_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tokens that remain after case-sensitive stop word filtering.

    Returns ``(line_id, word)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    return kept_tokens(lines.select("line_id", "line"), stop_words, case_sensitive=True)


def kept_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lowercased tokens left after stop word filtering, without grouping by word.

    Returns ``(input_words)``.
    """
    return count_kept_tokens(kept_tokens(*read_corpus(spark, data_dir)))


def _read_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_lines").select("line_id", "line")

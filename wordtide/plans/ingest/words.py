"""Cleaned and tokenized headlines, as used by the word count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.functions.text import blank_non_letters, lower_case
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import extract_year
from wordtide.session import new_temp_path
from wordtide.sinks.tables import write_table
from wordtide.sources.tables import read_corpus, read_table


def write_token_table(
    lines: DataFrame, output: str, stop_words: WordSet, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Write ``(line_id, year, word)`` per non-stop token, partitioned by year, without a shuffle.

    Tokens from lines without a valid year are written with a null year.
    """
    tokens = kept_tokens(extract_year(lines, years), stop_words).select(
        "line_id", "year", "word"
    )
    return write_table(tokens, output, partition_by=["year"])


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace non-letters with spaces in original and lowercased headlines to show token splits.

    Returns ``(line_id, cleaned, folded)``.
    """
    return read_table(spark, data_dir, "news_lines").select(
        "line_id",
        blank_non_letters("line").alias("cleaned"),
        blank_non_letters(lower_case("line")).alias("folded"),
    )


def token_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per non-stop token in each line, partitioned by year, for ad hoc SQL queries.

    Returns ``(line_id, year, word)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    return write_token_table(
        lines, output or new_temp_path(spark, "token_table"), stop_words
    )

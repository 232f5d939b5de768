"""Pipeline steps from tokens to rankings. Unless noted, they ignore case and drop stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.functions.dates import YearRange
from wordtide.functions.text import lower_case
from wordtide.operators.counts import (
    count_words,
    merge_counts,
    overall_counts,
    yearly_counts,
)
from wordtide.operators.ranking import sort_counts
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.top_words import top_words, top_words_by_year
from wordtide.operators.years import check_years, extract_year
from wordtide.paths import publishing
from wordtide.session import new_temp_path
from wordtide.sinks.count_files import write_counts
from wordtide.sinks.reports import format_report
from wordtide.sources.saved_counts import (
    OVERALL_SCOPE,
    read_counts,
    validate_saved_counts,
)
from wordtide.sources.tables import read_corpus, read_table

MIDDLE_YEARS = YearRange(2010, 2014)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each non-stop word across all headlines.

    Returns ``(word, cnt)``.
    """
    return overall_counts(*read_corpus(spark, data_dir))


def yearly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each non-stop word per reporting year.

    Returns ``(year, word, cnt)``.
    """
    return yearly_counts(*read_corpus(spark, data_dir))


def middle_years_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per year for 2010 to 2014, dropping lines with a missing or out-of-range year.

    Returns ``(year, word, cnt)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    counts = count_words(kept_tokens(extract_year(lines), stop_words), ["year"])
    return check_years(counts, MIDDLE_YEARS, on_invalid="drop")


def sorted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all word counts by descending frequency.

    Returns ``(word, cnt)``.
    """
    return sort_counts(word_counts(spark, data_dir))


def sorted_yearly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all yearly word counts by year, then by descending frequency.

    Returns ``(year, word, cnt)``.
    """
    return sort_counts(yearly_word_counts(spark, data_dir), by=["year"])


def stored_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all word counts to Parquet and read them back.

    Returns ``(word, cnt)``.
    """
    output = output or new_temp_path(spark, "stored_word_counts")
    with publishing(spark, output) as staging_dir:
        write_counts(word_counts(spark, data_dir), staging_dir)
    return read_counts(spark, output)


def all_time_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current and saved overall counts, applying the same case and stop word rules to both.

    Returns ``(word, cnt)``.
    """
    saved_counts = validate_saved_counts(
        read_table(spark, data_dir, "saved_counts")
    ).valid
    previous_counts = saved_counts.filter(col("scope") == OVERALL_SCOPE).select(
        "word", "cnt"
    )
    lines, stop_words = read_corpus(spark, data_dir)
    normalized_counts = stop_words.drop_from(
        previous_counts.withColumn("word", lower_case("word"))
    )
    return merge_counts(normalized_counts, overall_counts(lines, stop_words))


def overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most frequent words, without writing a report.

    Returns ``(rank, word, cnt)``.
    """
    return top_words(*read_corpus(spark, data_dir), case_sensitive=False)


def yearly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's 100 most frequent words, without writing reports.

    Returns ``(year, rank, word, cnt)``.
    """
    return top_words_by_year(
        *read_corpus(spark, data_dir), case_sensitive=False, on_invalid="drop"
    )


def cased_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the overall report lines for a case-sensitive run with stop word filtering.

    Returns ``(value)``.
    """
    return format_report(top_words(*read_corpus(spark, data_dir)))

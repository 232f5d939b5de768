"""Overall, yearly and per-feed reports for the headline table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.functions.text import report_line
from wordtide.plans.reports.publish import (
    publish_group_reports,
    publish_overall_report,
    publish_yearly_reports,
)
from wordtide.session import new_temp_path
from wordtide.sources.tables import read_corpus, read_table


def top_words_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archive's main report: the top 100 lowercased words, excluding stop words.

    Returns ``(rank, word, cnt, report_line)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    output = output or new_temp_path(spark, "top_words_report")
    run = publish_overall_report(lines, output, stop_words, case_sensitive=False)
    return run.ranking.select("rank", "word", "cnt", report_line().alias("report_line"))


def top_words_default(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top 100 words with default options: case-sensitive, with no stop word removal.

    Returns ``(rank, word, cnt, report_line)``.
    """
    lines = read_table(spark, data_dir, "news_lines")
    run = publish_overall_report(
        lines, output or new_temp_path(spark, "top_words_default")
    )
    return run.ranking.select("rank", "word", "cnt", report_line().alias("report_line"))


def yearly_top_words_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top 100 lowercased words per year, excluding stop words.

    Returns ``(year, rank, word, cnt, report_line)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    output = output or new_temp_path(spark, "yearly_top_words_reports")
    run = publish_yearly_reports(lines, output, stop_words, case_sensitive=False)
    return run.ranking.select(
        "year", "rank", "word", "cnt", report_line().alias("report_line")
    )


def yearly_top_words_cased(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top 100 words per year, preserving case to distinguish names and acronyms.

    Returns ``(year, rank, word, cnt)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    run = publish_yearly_reports(
        lines, output or new_temp_path(spark, "yearly_top_words_cased"), stop_words
    )
    return run.ranking.select("year", "rank", "word", "cnt")


def top_words_by_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top 100 words per feed, with each word's share of the feed's filtered tokens.

    Returns ``(feed, rank, word, cnt, share)``.
    """
    lines, stop_words = read_corpus(spark, data_dir)
    output = output or new_temp_path(spark, "top_words_by_feed")
    run = publish_group_reports(
        lines, output, "feed", stop=stop_words, case_sensitive=False
    )
    share = col("cnt") / col("total")
    return run.ranking.select("feed", "rank", "word", "cnt", share.alias("share"))

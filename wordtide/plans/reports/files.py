"""Report jobs that take input and output paths, as invoked by the CLI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.functions.text import report_line
from wordtide.operators.ranking import REPORT_SIZE
from wordtide.plans.reports.publish import (
    ReportRun,
    publish_group_reports,
    publish_input_reports,
)
from wordtide.session import new_temp_path
from wordtide.sources.inputs import read_csv_lines, read_lines, read_stop_words
from wordtide.sources.tables import get_table_path


def run_overall_report(
    spark: SparkSession,
    source: str,
    output: str,
    stop_lists: Sequence[str] = (),
    case_sensitive: bool = True,
    k: int = REPORT_SIZE,
) -> ReportRun:
    """Write a report of the most frequent words in a text file, directory, glob or table."""
    stop_words = read_stop_words(spark, stop_lists)
    return publish_input_reports(
        read_lines(spark, source), output, stop_words, case_sensitive, k
    )


def run_yearly_reports(
    spark: SparkSession,
    source: str,
    output: str,
    stop_lists: Sequence[str] = (),
    case_sensitive: bool = True,
    k: int = REPORT_SIZE,
    years: YearRange = NEWS_YEARS,
    strict: bool = False,
    csv: bool = False,
) -> ReportRun:
    """Write one report per year from dated text, or from the raw CSV export if ``csv`` is set."""
    stop_words = read_stop_words(spark, stop_lists)
    input_data = (
        read_csv_lines(spark, source, years) if csv else read_lines(spark, source)
    )
    return publish_input_reports(
        input_data, output, stop_words, case_sensitive, k, years, strict
    )


def run_group_reports(
    spark: SparkSession,
    source: str,
    output: str,
    group: str,
    text: str = "line",
    stop_lists: Sequence[str] = (),
    case_sensitive: bool = True,
    k: int = REPORT_SIZE,
) -> ReportRun:
    """Write one report per value of ``group`` from the ``text`` column of a Parquet table."""
    stop_words = read_stop_words(spark, stop_lists)
    df = spark.read.parquet(source)
    return publish_group_reports(df, output, group, text, stop_words, case_sensitive, k)


def folder_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top 100 words in a directory of plain and gzipped files, using its stop lists.

    Returns ``(rank, word, cnt, report_line)``.
    """
    run = run_overall_report(
        spark,
        source=get_table_path(data_dir, "text_files"),
        output=output or new_temp_path(spark, "folder_top_words"),
        stop_lists=[get_table_path(data_dir, "stop_files")],
        case_sensitive=False,
    )
    return run.ranking.select("rank", "word", "cnt", report_line().alias("report_line"))


def folder_yearly_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top 100 words per year in a directory of dated files, using its stop lists.

    Returns ``(year, rank, word, cnt)``.
    """
    run = run_yearly_reports(
        spark,
        source=get_table_path(data_dir, "text_files"),
        output=output or new_temp_path(spark, "folder_yearly_top_words"),
        stop_lists=[get_table_path(data_dir, "stop_files")],
        case_sensitive=False,
    )
    return run.ranking.select("year", "rank", "word", "cnt")


def csv_yearly_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top 100 words per year from the raw CSV export, quarantining invalid records.

    Returns ``(year, rank, word, cnt)``.
    """
    run = run_yearly_reports(
        spark,
        source=get_table_path(data_dir, "csv_records"),
        output=output or new_temp_path(spark, "csv_yearly_top_words"),
        stop_lists=[get_table_path(data_dir, "stop_words")],
        case_sensitive=False,
        csv=True,
    )
    return run.ranking.select("year", "rank", "word", "cnt")

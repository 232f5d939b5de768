"""Rank, merge and export saved count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from wordtide.functions.text import report_line
from wordtide.operators.counts import sum_counts, yearly_counts
from wordtide.operators.ranking import REPORT_SIZE
from wordtide.paths import publishing
from wordtide.plans.reports.publish import ReportRun, publish_reports
from wordtide.session import new_temp_path
from wordtide.sinks.count_files import write_sequence_counts
from wordtide.sinks.tables import write_tables
from wordtide.sources.saved_counts import read_sequence_counts, validate_saved_counts
from wordtide.sources.tables import read_corpus, read_table


def publish_shard_reports(
    saved_counts: DataFrame, output: str, k: int = REPORT_SIZE
) -> ReportRun:
    """Write one report per shard and scope; invalid rows go to ``invalid_counts``."""
    valid, invalid = validate_saved_counts(saved_counts)
    keys = ["shard_id", "scope"]
    return publish_reports(
        sum_counts(valid, keys), output, keys, k, {"invalid_counts": invalid}
    )


def merge_shards(saved_counts: DataFrame, output: str) -> DataFrame:
    """Sum all shards into the ``counts`` table; invalid rows go to ``invalid_counts``.

    ``shard_cnt`` is the number of shards containing the word. Yearly rows are not rolled up into
    the overall scope, because the same text may have been counted in both.
    """
    valid, invalid = validate_saved_counts(saved_counts)
    merged = valid.groupBy("scope", "word").agg(
        F.sum("cnt").alias("cnt"), count_distinct("shard_id").alias("shard_cnt")
    )
    return write_tables({"counts": merged, "invalid_counts": invalid}, output)["counts"]


def rank_saved_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the reports of earlier runs from their saved counts, without the source text.

    Returns ``(shard_id, scope, rank, word, cnt, report_line)``.
    """
    saved_counts = read_table(spark, data_dir, "saved_counts")
    run = publish_shard_reports(
        saved_counts, output or new_temp_path(spark, "rank_saved_counts")
    )
    return run.ranking.drop("total").withColumn("report_line", report_line())


def merge_saved_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the overall and yearly counts of all earlier runs into one table of 64-bit counts.

    Returns ``(scope, word, cnt, shard_cnt)``.
    """
    saved_counts = read_table(spark, data_dir, "saved_counts")
    return merge_shards(
        saved_counts, output or new_temp_path(spark, "merge_saved_counts")
    )


def export_sequence_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the yearly count table as SequenceFiles for MapReduce jobs and read it back.

    Returns ``(count_key, year, word, cnt)``.
    """
    output = output or new_temp_path(spark, "export_sequence_counts")
    with publishing(spark, output) as staging_dir:
        write_sequence_counts(yearly_counts(*read_corpus(spark, data_dir)), staging_dir)
    return read_sequence_counts(spark, output, by_year=True)

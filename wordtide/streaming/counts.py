"""Incrementally update the full count table and the yearly reports.

Spark keeps the counts in its state store and emits only those that a batch changed, so the cost of
a batch scales with batch size rather than vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.operators.counts import yearly_counts
from wordtide.operators.ranking import REPORT_SIZE
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import lines_without_year
from wordtide.session import new_temp_path
from wordtide.sinks.versioned import VersionedTable, latest_per_key
from wordtide.sinks.yearly import YearlyReports
from wordtide.sources.tables import read_stop_list
from wordtide.streaming.arrivals import backfill
from wordtide.streaming.job import StreamJob, for_each_aggregate_update


class RunningCounts(StreamJob):
    """Maintains ``counts``: each word's ``cnt`` and ``last_arrived_at``, excluding stop words."""

    def __init__(self, spark: SparkSession, folder: str, stop: WordSet) -> None:
        super().__init__(spark, folder)
        self.stop = stop
        schema = "word STRING, cnt BIGINT, last_arrived_at TIMESTAMP"
        self.counts = VersionedTable(
            spark, f"{folder}/counts", schema, latest_per_key("word")
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        totals = (
            kept_tokens(stream, self.stop)
            .groupBy("word")
            .agg(count("*").alias("cnt"), F.max("arrived_at").alias("last_arrived_at"))
        )
        return {"counts": for_each_aggregate_update(totals, self.counts.apply)}

    def result(self) -> DataFrame:
        return self.counts.read()


class LiveYearlyReports(StreamJob):
    """Keeps one report per year in ``reports``, and undated lines in ``lines_without_year``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop: WordSet,
        k: int = REPORT_SIZE,
        years: YearRange = NEWS_YEARS,
    ) -> None:
        super().__init__(spark, folder)
        self.stop = stop
        self.years = years
        self.reports = YearlyReports(spark, f"{folder}/reports", k)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = yearly_counts(stream, self.stop, self.years)
        undated_lines = lines_without_year(stream, self.years)
        return {
            "reports": for_each_aggregate_update(counts, self.reports.follow),
            "lines_without_year": self._appending_to(
                "lines_without_year", undated_lines
            ),
        }

    def result(self) -> DataFrame:
        return self.reports.read()


def stream_running_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the headlines into the full count table, upserting the counts each batch changes.

    Returns ``(word, cnt, last_arrived_at)``.
    """
    output = output or new_temp_path(spark, "stream_running_counts")
    job = RunningCounts(spark, output, read_stop_list(spark, data_dir))
    return backfill(job, data_dir, "news_lines")


def stream_yearly_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the headlines into the yearly reports, replacing those affected by each batch.

    Returns ``(year, rank, word, cnt)``.
    """
    output = output or new_temp_path(spark, "stream_yearly_reports")
    job = LiveYearlyReports(spark, output, read_stop_list(spark, data_dir))
    return backfill(job, data_dir, "news_lines")

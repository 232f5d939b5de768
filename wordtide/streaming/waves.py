"""Sessionize the headlines that mention each watched term, splitting on inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from wordtide.functions.dates import MICROS_PER_HOUR, period_number
from wordtide.operators.terms import term_mentions, term_phrases
from wordtide.session import new_temp_path
from wordtide.sinks.versioned import VersionedTable
from wordtide.sources.tables import read_table
from wordtide.streaming.arrivals import backfill
from wordtide.streaming.job import StreamJob, for_each_aggregate_update


class CoverageSessions(StreamJob):
    """Maintains each term's sessions, including open ones, in ``waves``.

    A gap of more than ``gap_hours`` starts a new session. Mentions are pre-aggregated into tumbling
    windows of that length. All mentions in a window belong to the same session, so the state is one
    row per term and window, regardless of mention volume. A late row updates its window, which may
    merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, terms: DataFrame, gap_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self.phrases = term_phrases(terms)
        self.gap_micros = gap_hours * MICROS_PER_HOUR
        schema = (
            "term_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, line_cnt BIGINT"
        )
        self.waves = VersionedTable(spark, f"{folder}/waves", schema)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        period_stats = (
            term_mentions(stream.select("arrived_at", "line"), self.phrases)
            .groupBy(
                "term_id", period_number("arrived_at", self.gap_micros).alias("period")
            )
            .agg(
                F.min("arrived_at").alias("first_at"),
                F.max("arrived_at").alias("last_at"),
                count("*").alias("line_cnt"),
            )
        )
        return {
            "waves": for_each_aggregate_update(period_stats, self._store, "complete")
        }

    def result(self) -> DataFrame:
        return self.waves.read()

    def _store(self, period_stats: DataFrame, batch_label: str) -> None:
        term_window = Window.partitionBy("term_id").orderBy("period")
        inactivity_micros = unix_micros("first_at") - unix_micros(
            lag("last_at").over(term_window)
        )
        sessions = (
            period_stats.withColumn("starts_wave", inactivity_micros > self.gap_micros)
            .withColumn("wave", count_if("starts_wave").over(term_window))
            .groupBy("term_id", "wave")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("line_cnt").alias("line_cnt"),
            )
        )
        self.waves.replace(sessions, batch_label)


def stream_watch_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the headlines into coverage sessions for each watched term.

    Returns ``(term_id, first_at, last_at, line_cnt)``.
    """
    output = output or new_temp_path(spark, "stream_watch_sessions")
    job = CoverageSessions(spark, output, read_table(spark, data_dir, "watch_terms"))
    return backfill(job, data_dir, "news_lines")

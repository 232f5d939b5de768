"""Compute daily totals per feed from a stream with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_from_unix_date
from pyspark.sql.streaming import DataStreamWriter

from wordtide.functions.dates import MICROS_PER_DAY, period_number
from wordtide.functions.text import group_label
from wordtide.operators.tokens import with_filtered_word_count
from wordtide.operators.word_set import WordSet
from wordtide.session import checkpoint, new_temp_path
from wordtide.sinks.periodic import PeriodicTable, distinct_periods
from wordtide.sinks.versioned import VersionedTable, sum_per_key
from wordtide.sources.tables import read_stop_list
from wordtide.streaming.arrivals import BACKFILL_DAYS_PER_PART, backfill
from wordtide.streaming.job import StreamJob, for_each_batch


class DailyFeedTotals(StreamJob):
    """Maintains line and non-stop-word counts per feed and UTC day in ``totals``.

    Lines are deduplicated by ``line_id``. A duplicate may arrive at any time, so ids are retained
    indefinitely, in the ``seen`` table rather than the state store. A duplicate has the same
    arrival time as its original, so each batch is checked only against the ids for the days it
    contains. Each partition of ``seen`` covers ``days_per_part`` days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stop: WordSet, days_per_part: int = 1
    ) -> None:
        super().__init__(spark, folder)
        self.stop = stop
        schema = "line_id BIGINT, feed STRING, day INT, kept_words BIGINT"
        self.seen = PeriodicTable(spark, f"{folder}/seen", schema, "day", days_per_part)
        self.totals = VersionedTable(
            spark,
            f"{folder}/totals",
            "feed STRING, arrival_day DATE, line_cnt BIGINT, kept_words BIGINT",
            sum_per_key("feed", "arrival_day"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        day = period_number("arrived_at", MICROS_PER_DAY).cast("int")
        lines = stream.select("line_id", group_label("feed"), day.alias("day"), "line")
        return {"totals": for_each_batch(lines, self._store)}

    def result(self) -> DataFrame:
        return self.totals.read()

    def _store(self, batch: DataFrame, batch_label: str) -> None:
        counted_lines = checkpoint(
            with_filtered_word_count(batch, self.stop).drop("line").distinct()
        )
        seen_lines = self.seen.read_periods(
            distinct_periods(counted_lines, "day"), before=batch_label
        )
        self.seen.apply(
            counted_lines.join(seen_lines, "line_id", "left_anti"), batch_label
        )

        increments = (
            self.seen.changes(batch_label)
            .groupBy("feed", date_from_unix_date("day").alias("arrival_day"))
            .agg(count("*").alias("line_cnt"), F.sum("kept_words").alias("kept_words"))
        )
        self.totals.apply(increments, batch_label)


def stream_feed_totals_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the headlines into daily line and word counts per feed, ignoring duplicates.

    Returns ``(feed, arrival_day, line_cnt, kept_words)``.
    """
    output = output or new_temp_path(spark, "stream_feed_totals_once")
    job = DailyFeedTotals(
        spark, output, read_stop_list(spark, data_dir), BACKFILL_DAYS_PER_PART
    )
    return backfill(job, data_dir, "news_lines")

"""Finalize daily counts after a grace period, and store late-arriving rows separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    lit,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wordtide.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR
from wordtide.functions.numbers import most_frequent, sum_where
from wordtide.functions.text import folded_words
from wordtide.operators.counts import count_words
from wordtide.operators.word_set import WordSet
from wordtide.operators.years import lines_with_day
from wordtide.session import new_temp_path
from wordtide.sinks.versioned import VersionedTable, sum_per_key
from wordtide.sources.tables import read_stop_list
from wordtide.streaming.arrivals import backfill
from wordtide.streaming.job import StreamJob, for_each_batch

# Sentinel token appended once to every line, so its count equals the number of lines.
LINE_MARKER = ""


class WatermarkedDailyCounts(StreamJob):
    """Maintains ``on_time_counts`` per day and word, and appends late rows to ``late``.

    A row is late if it arrives ``grace_hours`` or more after the start of its day in UTC. Unlike a
    Spark watermark, this cutoff depends only on the row itself, not on previously seen data.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stop: WordSet, grace_hours: int = 72
    ) -> None:
        super().__init__(spark, folder)
        self.stop = stop
        self.grace_hours = grace_hours
        self.on_time_counts = VersionedTable(
            spark,
            f"{folder}/on_time_counts",
            "day DATE, word STRING, cnt BIGINT",
            sum_per_key("day", "word"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        dated = lines_with_day(stream)
        delay_micros = (
            unix_micros("arrived_at") - unix_date("day").cast("long") * MICROS_PER_DAY
        )
        is_late = delay_micros >= self.grace_hours * MICROS_PER_HOUR
        return {
            "on_time_counts": for_each_batch(
                dated.filter(~is_late).select("day", "line"), self._store
            ),
            "late": self._appending_to("late", dated.filter(is_late)),
        }

    def result(self) -> DataFrame:
        """Return daily on-time and late totals, and the top word without and with late rows."""
        late_counts = self._count(self._appended("late", "day DATE, line STRING"))
        on_time_counts = self.on_time_counts.read()
        word_counts = (
            on_time_counts.withColumn("on_time", col("cnt"))
            .unionByName(late_counts.withColumn("on_time", lit(0)))
            .groupBy("day", "word")
            .agg(F.sum("on_time").alias("on_time"), F.sum("cnt").alias("cnt"))
        )
        is_word = col("word") != LINE_MARKER
        late_cnt = col("cnt") - col("on_time")
        frequency_columns = {
            f"{name}_uses": when(is_word, col(name)) for name in ("on_time", "cnt")
        }
        return (
            word_counts.withColumns(frequency_columns)
            .groupBy("day")
            .agg(
                sum_where(~is_word, "on_time").alias("on_time_lines"),
                sum_where(~is_word, late_cnt).alias("late_lines"),
                sum_where(is_word, "on_time").alias("on_time_words"),
                sum_where(is_word, late_cnt).alias("late_words"),
                most_frequent("word", "on_time_uses").alias("on_time_top"),
                most_frequent("word", "cnt_uses").alias("final_top"),
            )
        )

    def _store(self, batch: DataFrame, batch_label: str) -> None:
        self.on_time_counts.apply(self._count(batch), batch_label)

    def _count(self, lines: DataFrame) -> DataFrame:
        word = explode(array_append(folded_words("line"), LINE_MARKER))
        return count_words(
            self.stop.drop_from(lines.select("day", word.alias("word"))), ["day"]
        )


def stream_late_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the headlines into finalized daily counts, and report the impact of late data.

    Returns ``(day, on_time_lines, late_lines, on_time_words, late_words, on_time_top, final_top)``.
    """
    output = output or new_temp_path(spark, "stream_late_counts")
    job = WatermarkedDailyCounts(spark, output, read_stop_list(spark, data_dir))
    return backfill(job, data_dir, "news_lines")

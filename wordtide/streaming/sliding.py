"""Rank the most frequent words over sliding windows of arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from wordtide.functions.dates import MICROS_PER_HOUR, period_number
from wordtide.operators.counts import count_words, sum_counts
from wordtide.operators.ranking import top_k
from wordtide.operators.tokens import kept_tokens
from wordtide.operators.word_set import WordSet
from wordtide.session import new_temp_path, get_shuffle_partitions
from wordtide.sinks.periodic import PeriodicTable, period_filter, distinct_periods
from wordtide.sinks.versioned import VersionedTable, latest_per_key, sum_per_key
from wordtide.sources.tables import read_stop_list
from wordtide.streaming.arrivals import BACKFILL_DAYS_PER_PART, backfill
from wordtide.streaming.job import StreamJob, for_each_batch


class SlidingTopWords(StreamJob):
    """Maintains ``rankings``: the top ``k`` words per window, sliding every ``slot_hours`` (UTC).

    A late row may update any window, so Spark's state store could never evict state. Counts are
    therefore stored in the ``slots`` table, once per slot rather than once per window, and each
    batch reads only the slots of the windows it affects. Each partition of ``slots`` covers
    ``days_per_part`` days.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop: WordSet,
        slot_hours: int = 6,
        slots_per_window: int = 4,
        k: int = 10,
        days_per_part: int = 1,
    ) -> None:
        super().__init__(spark, folder)
        self.stop = stop
        self.slot_micros = slot_hours * MICROS_PER_HOUR
        self.slots_per_window = slots_per_window
        self.k = k
        self.slots = PeriodicTable(
            spark,
            f"{folder}/slots",
            "slot INT, word STRING, cnt BIGINT",
            period="slot",
            periods_per_part=max(1, 24 * days_per_part // slot_hours),
            merge=sum_per_key("slot", "word"),
        )
        # Counts only increase, so a window's ranking never shrinks and upserts leave no stale rows.
        self.rankings = VersionedTable(
            spark,
            f"{folder}/rankings",
            "window_start TIMESTAMP, rank BIGINT, word STRING, cnt BIGINT",
            latest_per_key("window_start", "rank"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        slot = period_number("arrived_at", self.slot_micros).cast("int")
        return {
            "rankings": for_each_batch(
                stream.select(slot.alias("slot"), "line"), self._store
            )
        }

    def result(self) -> DataFrame:
        return self.rankings.read()

    def _store(self, batch: DataFrame, batch_label: str) -> None:
        self.slots.apply(
            count_words(kept_tokens(batch, self.stop), ["slot"]), batch_label
        )

        offsets = range(self.slots_per_window)
        changed_slots = distinct_periods(self.slots.changes(batch_label), "slot")
        affected_windows = {
            slot - offset for slot in changed_slots for offset in offsets
        }
        required_slots = {
            window + offset for window in affected_windows for offset in offsets
        }
        windowed_counts = (
            self.slots.read_periods(required_slots)
            .repartition(get_shuffle_partitions(self.spark), "word")
            .withColumn(
                "window", explode(array(*(col("slot") - offset for offset in offsets)))
            )
            .filter(period_filter("window", affected_windows))
        )
        ranked = top_k(sum_counts(windowed_counts, ["window"]), self.k, ["window"])
        window_start = timestamp_micros(col("window").cast("long") * self.slot_micros)
        self.rankings.apply(
            ranked.withColumn("window_start", window_start), batch_label
        )


def stream_sliding_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the headlines into the top ten words per 24-hour window, sliding every six hours.

    Returns ``(window_start, rank, word, cnt)``.
    """
    output = output or new_temp_path(spark, "stream_sliding_top_words")
    stop_words = read_stop_list(spark, data_dir)
    job = SlidingTopWords(
        spark, output, stop_words, days_per_part=BACKFILL_DAYS_PER_PART
    )
    return backfill(job, data_dir, "news_lines")

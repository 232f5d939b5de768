"""Alerts for new words that quickly reach an occurrence threshold."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    every,
    explode,
    lit,
    some,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from wordtide.functions.dates import MICROS_PER_HOUR
from wordtide.functions.text import folded_words
from wordtide.operators.ranking import top_k
from wordtide.operators.tokens import deduplicate_lines
from wordtide.operators.word_set import WordSet
from wordtide.session import checkpoint, new_temp_path, run_concurrently
from wordtide.sinks.versioned import VersionedTable, latest_per_key
from wordtide.sources.tables import read_stop_list
from wordtide.streaming.arrivals import backfill
from wordtide.streaming.job import StreamJob, for_each_batch


class EmergingWords(StreamJob):
    """Maintains ``alerts``: words seen in ``lines`` lines within ``hours`` of first appearing.

    Only a word's earliest occurrences matter, so ``sightings`` stores just those. A late-arriving
    row can rank among them, which may update or retract an alert. Each batch re-ranks occurrences
    only for the words it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop: WordSet,
        lines: int = 5,
        hours: int = 168,
    ) -> None:
        super().__init__(spark, folder)
        self.stop = stop
        self.lines = lines
        self.sightings = VersionedTable(
            spark,
            f"{folder}/sightings",
            "word STRING, arrived_at TIMESTAMP, line_id BIGINT",
            merge=self._earliest,
        )
        elapsed_micros = unix_micros("alert_at") - unix_micros("first_at")
        self.alerts = VersionedTable(
            spark,
            f"{folder}/alerts",
            "word STRING, first_at TIMESTAMP, alert_at TIMESTAMP",
            merge=latest_per_key(
                "word", deleted=elapsed_micros > hours * MICROS_PER_HOUR
            ),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "alerts": for_each_batch(
                stream.select("line_id", "arrived_at", "line"), self._store
            )
        }

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _earliest(self, occurrences: DataFrame) -> DataFrame:
        return top_k(occurrences, self.lines, ["word"], ["arrived_at", "line_id"]).drop(
            "rank"
        )

    def _store(self, batch: DataFrame, label: str) -> None:
        """Store new occurrences that rank among a word's earliest and update the affected alerts."""
        word = explode(array_distinct(folded_words("line"))).alias("word")
        incoming = self.stop.drop_from(
            deduplicate_lines(batch).select(word, "arrived_at", "line_id")
        )
        incoming = checkpoint(self._earliest(incoming))
        merged = (
            self.sightings.read_before(label, incoming.select("word").distinct())
            .withColumn("is_new", lit(False))
            .unionByName(incoming.withColumn("is_new", lit(True)))
            .groupBy("word", "arrived_at", "line_id")
            .agg(every("is_new").alias("is_new"))
        )
        earliest = checkpoint(self._earliest(merged))
        alert_candidates = earliest.groupBy("word").agg(
            (some("is_new") & (count("*") == self.lines)).alias("is_due"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("alert_at"),
        )
        run_concurrently(
            self.spark,
            partial(self.sightings.apply, earliest.filter("is_new"), label),
            partial(self.alerts.apply, alert_candidates.filter("is_due"), label),
        )


def stream_emerging_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the headlines and emit one alert per new word seen in five lines within a week.

    Returns ``(word, first_at, alert_at)``.
    """
    output = output or new_temp_path(spark, "stream_emerging_words")
    job = EmergingWords(spark, output, read_stop_list(spark, data_dir))
    return backfill(job, data_dir, "news_lines")

"""Base class and helpers for streaming jobs: startup, recovery, and micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchWriter = Callable[[DataFrame, str], object]


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``folder``.

    To restart it, run it again on the same folder. Spark replays the interrupted batch with the
    same label, and each sink skips labels it has already committed. Writes are therefore
    idempotent, and no row is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries on available data, or every ``interval`` (e.g. ``'1 minute'``)."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _appending_to(self, table: str, stream: DataFrame) -> DataStreamWriter:
        """Append to a Parquet table through Spark's file sink, which commits each batch once."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table}"
        )

    def _appended(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")


def for_each_batch(stream: DataFrame, write_batch: BatchWriter) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and its label."""
    return stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"batch-{batch_id}")
    )


def for_each_aggregate_update(
    aggregates: DataFrame, write_batch: BatchWriter, output_mode: str = "update"
) -> DataStreamWriter:
    """Call ``write_batch`` with the output of a streaming aggregation for each micro-batch.

    The output is fully materialized and cached first, so it is computed only once. Spark's state
    advances only if the whole batch is evaluated, and after a restart a sink that has already
    committed the label would skip reading it.
    """

    def materialize_and_write(batch: DataFrame, batch_label: str) -> None:
        batch.persist()
        try:
            batch.write.format("noop").mode("append").save()
            write_batch(batch, batch_label)
        finally:
            batch.unpersist()

    return for_each_batch(aggregates, materialize_and_write).outputMode(output_mode)

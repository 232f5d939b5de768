"""Apply a stream of line corrections to the stored yearly counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from wordtide.operators.word_set import WordSet
from wordtide.paths import exists, publishing, read_json, write_json
from wordtide.plans.upkeep.fixes import CorrectedCounts
from wordtide.session import new_temp_path
from wordtide.sinks.periodic import period_filter, distinct_periods
from wordtide.sources.tables import read_corpus
from wordtide.streaming.arrivals import backfill
from wordtide.streaming.job import StreamJob, for_each_batch

LINES_PER_BUCKET = 1 << 20


class IndexedCorrectedCounts(CorrectedCounts):
    """`CorrectedCounts` optimized for many small batches.

    The corpus is written once to ``lines``, hash-partitioned by line id into buckets of bounded
    size. A batch then reads at most one bucket per correction, regardless of corpus size.
    """

    def __init__(self, lines: DataFrame, stop: WordSet, folder: str) -> None:
        super().__init__(lines, stop, folder)
        spark = lines.sparkSession
        path = f"{folder}/lines"
        if not exists(spark, path):
            num_buckets = lines.count() // LINES_PER_BUCKET + 1
            bucketed = lines.select("line_id", "line", _bucket(num_buckets)).hint(
                "rebalance", "bucket"
            )
            with publishing(spark, path) as staging_dir:
                bucketed.write.partitionBy("bucket").parquet(staging_dir)
                write_json(
                    spark, f"{staging_dir}/_layout.json", {"buckets": num_buckets}
                )
        self._bucket = _bucket(read_json(spark, f"{path}/_layout.json")["buckets"])
        self._stored = spark.read.schema(
            "line_id BIGINT, line STRING, bucket BIGINT"
        ).parquet(path)

    def _lines_near(self, ids: DataFrame) -> DataFrame:
        affected_buckets = distinct_periods(ids.select(self._bucket), "bucket")
        return self._stored.filter(period_filter("bucket", affected_buckets))


def _bucket(buckets: int) -> Column:
    return pmod(xxhash64("line_id"), lit(buckets)).alias("bucket")


class LiveCorrections(StreamJob):
    """Updates the yearly counts of ``lines`` from corrections that may arrive out of order."""

    def __init__(
        self, spark: SparkSession, folder: str, lines: DataFrame, stop: WordSet
    ) -> None:
        super().__init__(spark, folder)
        self.corrected = IndexedCorrectedCounts(lines, stop, folder)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counts": for_each_batch(stream, self.corrected.apply)}

    def result(self) -> DataFrame:
        return self.corrected.counts.read()


def stream_line_fixes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream line updates and deletes into the stored yearly counts, and return those counts.

    Returns ``(year, word, cnt)``.
    """
    output = output or new_temp_path(spark, "stream_line_fixes")
    job = LiveCorrections(spark, output, *read_corpus(spark, data_dir))
    return backfill(job, data_dir, "line_fixes")

"""Streaming sources for landing folders and backfills of stored tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wordtide.paths import exists, publishing
from wordtide.session import choose_task_count
from wordtide.sources.tables import SCHEMAS, get_table_path
from wordtide.streaming.job import StreamJob

BACKFILL_BATCHES = 3
# A backfill batch spans years, so daily partitions would only create more small files.
BACKFILL_DAYS_PER_PART = 256
MIN_ROWS_PER_FILE = 500
BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# By default Spark ignores files over a week older than the newest it has seen, and moving or
# syncing a file preserves its modification time.
UNLIMITED_FILE_AGE = "365000d"


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of a standard table."""
    return _create_stream_reader(spark, files_per_batch).load(
        folder, "parquet", SCHEMAS[table]
    )


def read_file_path_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each file arriving in ``folder``; the job reads the content itself."""
    reader = _create_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA).select("path")


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )


def backfill(
    job: StreamJob, data_dir: str, table: str, num_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Run a whole table through ``job`` in about ``num_batches`` batches and return its result.

    Use this for static tables and `read_table_stream` for growing ones. A table with enough files
    is streamed in place. A batch needs at least one whole file, so a table with too few is first
    copied, unchanged, into smaller files in the job's folder.
    """
    spark = job.spark
    source_path = get_table_path(data_dir, table)
    copy_path = f"{job.folder}/backfill"
    read_parquet = spark.read.schema(SCHEMAS[table]).parquet
    if len(read_parquet(source_path).inputFiles()) < max(num_batches, 2) and not exists(
        spark, copy_path
    ):
        _write_batch_files(read_parquet(source_path), copy_path, num_batches)
    folder = copy_path if exists(spark, copy_path) else source_path
    files_per_batch = math.ceil(len(read_parquet(folder).inputFiles()) / num_batches)
    return job.catch_up(read_table_stream(spark, folder, table, files_per_batch))


def _write_batch_files(df: DataFrame, folder: str, num_batches: int) -> None:
    """Write enough files for each batch to run several tasks in parallel."""
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / num_batches)
    rows_per_file = math.ceil(
        rows_per_batch / choose_task_count(spark, rows_per_batch, MIN_ROWS_PER_FILE)
    )
    with publishing(spark, folder) as staging_path:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_path)

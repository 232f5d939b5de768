"""Ingest incoming text files into a line table with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.operators.years import extract_year
from wordtide.paths import exists, intermediate_folder, escape_glob, make_folder, move
from wordtide.session import new_temp_path
from wordtide.sources.lines import REJECT_REASON_COLUMN
from wordtide.sources.text_files import (
    UNREADABLE_FILES,
    read_text_files,
    unpack_text_files,
)
from wordtide.streaming.arrivals import backfill
from wordtide.streaming.job import StreamJob, for_each_batch

REJECTED_SCOPE = "rejected"
NO_YEAR = -1

# Staging subdirectory for each table, produced by a single partitioned write per batch.
OUTPUT_FOLDERS = {
    "lines": "table=lines",
    "quarantine": f"table=quarantine/year={NO_YEAR}",
    UNREADABLE_FILES: f"table={UNREADABLE_FILES}/year={NO_YEAR}",
}


class FolderIngest(StreamJob):
    """Appends dated lines to ``lines``, partitioned by year, and the rest to ``quarantine``.

    Both tables record each line's source file. Files that cannot be unpacked are listed in
    ``unreadable_files``. The stream contains either packed files or file paths, which are loaded
    with `read_text_files`. Each batch is decoded once and committed to each table by renaming a
    single staging subdirectory.
    """

    def __init__(
        self, spark: SparkSession, folder: str, years: YearRange = NEWS_YEARS
    ) -> None:
        super().__init__(spark, folder)
        self.years = years

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        for table in OUTPUT_FOLDERS:
            make_folder(self.spark, f"{self.folder}/{table}")
        return {"lines": for_each_batch(stream, self._store)}

    def result(self) -> DataFrame:
        """Return ``(file_id, scope, line_cnt)``, where ``scope`` is a year or ``'rejected'``."""
        dated = self._appended("lines", "file_id BIGINT, year STRING")
        rejected = self._appended("quarantine", "file_id BIGINT")
        return (
            dated.select("file_id", col("year").alias("scope"))
            .union(rejected.select("file_id", lit(REJECTED_SCOPE)))
            .groupBy("file_id", "scope")
            .agg(count("*").alias("line_cnt"))
        )

    def _store(self, files: DataFrame, batch_label: str) -> None:
        if "path" not in files.columns:
            decoded = unpack_text_files(files)
        elif paths := [escape_glob(file.path) for file in files.collect()]:
            decoded = read_text_files(self.spark, paths)
        else:
            return
        target_table = coalesce(
            REJECT_REASON_COLUMN, when(col("year").isNull(), "quarantine"), lit("lines")
        )
        rows = (
            extract_year(decoded.rows, self.years)
            .withColumn("table", target_table)
            .drop(REJECT_REASON_COLUMN)
        )
        with intermediate_folder(self.spark, self.folder, "_draft-") as staging_dir:
            rows.fillna(NO_YEAR, ["year"]).write.partitionBy("table", "year").parquet(
                staging_dir
            )
            for table, subdir in OUTPUT_FOLDERS.items():
                target_path = f"{self.folder}/{table}/delivery={batch_label}"
                if exists(self.spark, f"{staging_dir}/{subdir}") and not exists(
                    self.spark, target_path
                ):
                    move(self.spark, f"{staging_dir}/{subdir}", target_path)


def stream_folder_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the input folder's files into a line table, and report line counts per file.

    Returns ``(file_id, scope, line_cnt)``.
    """
    job = FolderIngest(spark, output or new_temp_path(spark, "stream_folder_ingest"))
    return backfill(job, data_dir, "text_files")

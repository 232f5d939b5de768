"""Incrementally updated sinks for yearly word counts and yearly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, lit, regexp_extract

from wordtide.functions.numbers import coalesce_to_zero
from wordtide.operators.ranking import REPORT_SIZE, top_k
from wordtide.paths import child_names, copy_over, exists, make_folder
from wordtide.session import checkpoint
from wordtide.sinks.reports import REPORT_NAME, write_reports
from wordtide.sinks.versioned import VersionedTable, latest_per_key
from wordtide.sources.reports import parse_report_lines

SWAP_MARKER = "_swapped_in"


class YearlyCounts(VersionedTable):
    """The stored ``(year, word, cnt)`` table. A word whose count reaches zero is deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge = latest_per_key("year", "word", deleted=col("cnt") == 0)
        super().__init__(spark, path, "year INT, word STRING, cnt BIGINT", merge)

    def add(self, deltas: DataFrame, label: str) -> None:
        """Add ``deltas``, which may be negative, and upsert only the affected counts."""
        deltas = checkpoint(deltas)
        existing = self.read_before(label, deltas.select("year", "word"))
        existing = existing.withColumnRenamed("cnt", "old_cnt")
        joined = deltas.join(existing, ["year", "word"], "left")
        self.apply(
            joined.withColumn("cnt", coalesce_to_zero("old_cnt") + col("cnt")), label
        )


class YearlyReports(VersionedTable):
    """One ``rank:word,cnt`` file per year, at the stable path ``current/<year>.txt``.

    Each report is replaced atomically. Earlier reports remain in their version folders.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = REPORT_SIZE) -> None:
        schema = "year INT, rank BIGINT, word STRING, cnt BIGINT"
        super().__init__(spark, path, schema, _latest_report_per_year)
        self.k = k

    def follow(self, increased_counts: DataFrame, label: str) -> None:
        """Update the reports for the years in ``increased_counts``, which holds the new totals.

        A word can only enter a report if its count increased, so it is enough to rank the previous
        report together with the increased counts.
        """
        previous = self.read_before(label).select(
            "year", "word", "cnt", lit(False).alias("rose")
        )
        top_increased = top_k(increased_counts, self.k, ["year"]).withColumn(
            "rose", lit(True)
        )
        candidates = (
            previous.unionByName(top_increased.select(*previous.columns))
            .withColumn("touched", F.max("rose").over(Window.partitionBy("year")))
            .filter("touched")
            .groupBy("year", "word")
            .agg(F.max("cnt").alias("cnt"))
        )
        self.apply(top_k(candidates, self.k, ["year"]), label)
        self.update_current()

    def update_current(self) -> None:
        """Copy the latest version's reports to ``current/``, completing any interrupted update."""
        latest_folders = [self._folder(version) for version in self.versions()[-1:]]
        if not latest_folders or exists(
            self.spark, f"{latest_folders[0]}/{SWAP_MARKER}"
        ):
            return
        for name in child_names(self.spark, latest_folders[0]):
            if name.startswith("year="):
                current_path = f"{self.path}/current/{name.removeprefix('year=')}.txt"
                copy_over(
                    self.spark,
                    f"{latest_folders[0]}/{name}/{REPORT_NAME}",
                    current_path,
                )
        make_folder(self.spark, f"{latest_folders[0]}/{SWAP_MARKER}")

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        write_reports(rows, folder, by=["year"])

    def _read_files(self, folders: list[str]) -> DataFrame:
        # Partition discovery would fail on versions that updated no year and so contain no files.
        lines = self.spark.read.text(folders, recursiveFileLookup=True)
        path = col("_metadata.file_path")
        pattern = "/version=([^/]+)/year=([0-9]+)/[^/]+$"
        with_partition_cols = lines.select(
            "value",
            regexp_extract(path, pattern, 1).alias("version"),
            regexp_extract(path, pattern, 2).cast("int").alias("year"),
        )
        return parse_report_lines(with_partition_cols, by=["version", "year"])


def _latest_report_per_year(rows: DataFrame) -> DataFrame:
    version_rank = dense_rank().over(
        Window.partitionBy("year").orderBy(desc("version"))
    )
    return rows.withColumn("age", version_rank).filter("age = 1")

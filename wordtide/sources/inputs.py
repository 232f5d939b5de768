"""Read job inputs from raw files or from a Parquet table with the same content.

Millions of small files are slow to list and open, so archives often compact them into a table. A
path that ends in ``.parquet`` is read as such a table, and any other path as a file, a folder or a
glob.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wordtide.functions.dates import NEWS_YEARS, YearRange
from wordtide.operators.word_set import NO_STOP_WORDS, WordSet
from wordtide.sources.csv_export import (
    REJECTED_RECORDS,
    parse_csv_records,
    read_csv_records,
)
from wordtide.sources.lines import REJECT_REASON_COLUMN, Input
from wordtide.sources.stop_files import read_stop_file, split_stop_files
from wordtide.sources.text_files import read_text_files, unpack_text_files


def read_lines(spark: SparkSession, path: str) -> Input:
    """Read plain or gzipped text files, a table of such files, or a table with a ``line`` column."""
    if not _is_parquet_path(path):
        return read_text_files(spark, [path])
    df = spark.read.parquet(path)
    return Input.of_lines(df) if "line" in df.columns else unpack_text_files(df)


def read_csv_export(
    spark: SparkSession, path: str, years: YearRange = NEWS_YEARS
) -> DataFrame:
    """Read and validate CSV files, or a table with one record per row in ``csv_text``."""
    records = (
        spark.read.parquet(path)
        if _is_parquet_path(path)
        else read_csv_records(spark, path)
    )
    return parse_csv_records(records, years)


def read_csv_lines(
    spark: SparkSession, path: str, years: YearRange = NEWS_YEARS
) -> Input:
    """Read a CSV export as dated lines."""
    parsed = read_csv_export(spark, path, years)
    reject_reason = when(col("status") != "ok", REJECTED_RECORDS)
    records = parsed.filter(col("status") != "header")
    return Input(
        records.withColumn(REJECT_REASON_COLUMN, reject_reason), (REJECTED_RECORDS,)
    )


def read_stop_entries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read stop lists as ``(file_name, word)`` rows. Fails if any list is missing or unreadable.

    Each path is a text file, a table of such files, or a table of entries in column ``word``.
    """

    def read_entries(path: str) -> DataFrame:
        if not _is_parquet_path(path):
            return read_stop_file(spark, path)
        df = spark.read.parquet(path)
        if "word" in df.columns:
            return df.select(lit(path).alias("file_name"), "word")
        return split_stop_files(df)

    return reduce(DataFrame.unionByName, map(read_entries, paths))


def read_stop_words(spark: SparkSession, paths: Sequence[str]) -> WordSet:
    """Read the stop words for a run. If ``paths`` is empty, no words are filtered out."""
    return WordSet(read_stop_entries(spark, paths)) if paths else NO_STOP_WORDS


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")

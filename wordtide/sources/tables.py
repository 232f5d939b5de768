"""Schemas and readers for a data folder's standard tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.word_set import WordSet

SCHEMAS = {
    "news_lines": "line_id BIGINT, feed STRING, arrived_at TIMESTAMP, line STRING",
    "line_fixes": (
        "fix_id BIGINT, line_id BIGINT, fixed_at TIMESTAMP, withdrawn BOOLEAN, line STRING"
    ),
    "text_files": "file_id BIGINT, file_name STRING, file_bytes BINARY",
    "csv_records": "record_id BIGINT, csv_text STRING",
    "saved_counts": "shard_id BIGINT, by_year BOOLEAN, count_key STRING, cnt INT",
    "stop_words": "list_name STRING, word STRING",
    "stop_files": "file_name STRING, file_text STRING",
    "watch_terms": "term_id BIGINT, term STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_stop_list(spark: SparkSession, data_dir: str) -> WordSet:
    """Read the entries of all lists in the ``stop_words`` table."""
    return WordSet(read_table(spark, data_dir, "stop_words"))


def read_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, WordSet]:
    """Read the headlines and the stop list, the two inputs of most jobs."""
    return read_table(spark, data_dir, "news_lines"), read_stop_list(spark, data_dir)
